"""Check that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from signalyard.__main__ import get_jobs
from signalyard.plans import (
    exports_sql,
    incidents_sql,
    inventory_sql,
    live_sql,
    loading_sql,
    logs_sql,
    metrics_sql,
    reading_sql,
    streams_sql,
)
from tests import odd_rows
from tests.builders import write_archive
from tests.compare import assert_same_rows, collect_dicts, run_sql

JOBS = get_jobs()
MODULES = (
    *(logs_sql, metrics_sql, incidents_sql, inventory_sql),
    *(reading_sql, live_sql, loading_sql, exports_sql, streams_sql),
)

STATEMENTS = {
    name.lower(): sql
    for module in MODULES
    for name, sql in vars(module).items()
    if name.isupper() and name.lower() in JOBS
}

# Implementation-defined columns, excluded from the comparison. Each job's own tests check their invariants.
NONDETERMINISTIC_COLUMNS = {
    "export_log_headers": ["insert_id"],
    "build_log_entries": ["entry"],
    "batch_logs": ["lane", "request_no"],
    "build_time_series": ["item"],
    "batch_metrics": ["lane", "request_no"],
    "send_logs": ["insert_id", "request_id"],
    "send_metrics": ["request_id"],
    "send_legacy_logs": ["insert_id"],
    "resume_log_export": ["resumed_entries"],
    "resume_metric_export": ["run_no"],
}


def check_job(spark, archive, name):
    rows = collect_dicts(JOBS[name](spark, str(archive)))
    if name == "stream_logs":
        entry_ids = {row["entry_id"] for row in rows}
        ingested_rows = [
            row
            for row in run_sql(archive, loading_sql.INGEST_LOG_FILES)
            if row["entry_id"] in entry_ids
        ]
        assert_same_rows(rows, ingested_rows, ignore=["parent", "insert_id"])
        rows = [
            {
                column: row[column]
                for column in ("parent", "insert_id", "time_unix_nano")
            }
            for row in rows
        ]
    assert_same_rows(
        rows,
        run_sql(archive, STATEMENTS[name]),
        ignore=NONDETERMINISTIC_COLUMNS.get(name, ()),
    )
    return rows


@pytest.fixture(scope="session")
def results(request, spark, sample, tmp_path_factory):
    """Run the selected cases concurrently, since each is a sequence of small Spark jobs that leaves most cores idle."""
    archives = {
        "sample": sample,
        "odd": write_archive(
            tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables()
        ),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    # Use a separate session to isolate these jobs from config changes made by other tests.
    session = spark.newSession()
    with ThreadPoolExecutor(3) as pool:
        yield {
            (case["archive"], case["name"]): pool.submit(
                check_job, session, archives[case["archive"]], case["name"]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("archive", ["sample", "odd"])
def test_job_matches_reference_sql(results, archive, name):
    assert results[archive, name].result(), "the input leaves nothing to compare"
