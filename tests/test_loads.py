"""Tests for stored tables, batch loads and streaming ingestion, using synthetic records."""

import json
from functools import partial

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from signalyard import Connection, StoredTable, storage
from signalyard.instants import DAY, SECOND
from signalyard.operators import loads
from signalyard.plans.settings import NOW
from signalyard.sources.connection import Response
from signalyard.sources.files import read_json_lines
from signalyard.storage import Folder
from signalyard.streaming import export, logs, metrics
from signalyard.streaming.arrivals import (
    run_available_now,
    get_output_table,
    read_arrivals,
    replay,
)
from tests.builders import (
    rfc3339_ago,
    datetime_ago,
    make_raw_df,
    make_series,
    make_archive_df,
)
from tests.compare import column, collect_sorted_tuples
from tests.transports import ScriptedTransport


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def test_append_is_idempotent_and_atomic(spark, table):
    table.append(spark.range(2), "first")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(2, 4).selectExpr("IF(id = 3, raise_error('stop'), id) AS id"),
            "second",
        )
    assert (table.loads(), column(table.read(), "id")) == (["first"], [0, 1])
    for _ in range(2):
        table.append(spark.range(2, 4), "second")
    assert (table.loads(), column(table.read(), "id")) == (
        ["first", "second"],
        [0, 1, 2, 3],
    )


def test_merge_rewrites_only_affected_partitions(spark, table):
    table.merge(
        spark.range(20).selectExpr("id", "2 AS rank"),
        "first",
        "id div 10",
        ["id"],
        ["rank"],
    )
    snapshot_df = table.read()
    table.merge(
        spark.range(15, 25).selectExpr("id", "1 AS rank"),
        "second",
        "id div 10",
        ["id"],
        ["rank"],
    )
    assert collect_sorted_tuples(table.read()) == [
        (key, 2 if key < 15 else 1) for key in range(25)
    ]
    assert set(snapshot_df.inputFiles()) & set(table.read().inputFiles()) == set(
        table.read(only=["0"]).inputFiles()
    )
    assert snapshot_df.count() == 20


def add_up(rows):
    return rows.groupBy("id").sum("n").toDF("id", "n")


def test_upsert_writes_only_incoming_keys_regardless_of_distribution(spark, table):
    table.upsert(
        spark.range(1000).selectExpr("nullif(id, 0) AS id", "1L AS n"),
        "all",
        ["id"],
        add_up,
    )
    files_before = set(table.read().inputFiles())
    for _ in range(2):
        table.upsert(
            spark.range(0, 1000, 50).selectExpr("nullif(id, 0) AS id", "1L AS n"),
            "few",
            ["id"],
            add_up,
        )
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - files_before).count() == 20
    )
    assert collect_sorted_tuples(table.read()) == [
        (key or None, 1 if key % 50 else 2) for key in range(1000)
    ]
    with pytest.raises(ValueError, match="kept by the key"):
        table.append(spark.range(1), "other")


def test_compaction_bounds_commit_size(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "FOLDERS_PER_TIER", 2)
    for load_id in [*range(8), 0, 5]:
        table.upsert(
            spark.range(load_id, load_id + 2).selectExpr("id", "1L AS n"),
            str(load_id),
            ["id"],
            add_up,
        )
        if load_id == 6:
            assert column(table.read(), "n") == [1, *[2] * 6, 1]
    assert column(table.read(), "n") == [1, *[2] * 7, 1]
    sizes = [
        commit.stat().st_size
        for commit in sorted(tmp_path.glob("table/commits/[0-9]*.json"))
    ]
    assert len(sizes) == 8 and sizes[-1] <= sizes[0]


def test_time_range_read_prunes_day_partitions(spark, table):
    entries = [
        {"timestamp": rfc3339_ago(days * 86_400), "textPayload": str(days)}
        for days in range(4)
    ]
    loads.ingest_logs(
        table, make_raw_df(spark, "log_entries", *entries, {}, "cut"), "all"
    )
    valid_df = loads.read_valid_rows(table, NOW - 2 * DAY + 1, NOW - DAY)
    assert collect_sorted_tuples(valid_df, "body") == [("1",)]
    assert {file.split("/")[-2] for file in valid_df.inputFiles()} == {
        "part=2024-01-29",
        "part=2024-01-30",
    }


def test_two_writers_cannot_publish_the_same_commit(spark, tmp_path):
    Folder(spark, str(tmp_path)).publish_text("commits/1", "first")
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).publish_text("commits/1", "second")


def test_json_lines_ingestion_quarantines_malformed_lines(spark, table, tmp_path):
    (tmp_path / "in.jsonl").write_text(
        json.dumps({"textPayload": "a", "timestamp": rfc3339_ago(1)})
        + '\r\n{"cut\n{}\n'
    )
    lines_df = read_json_lines(
        spark, str(tmp_path / "in.jsonl"), "entry", parent="projects/p"
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            loads.ingest_logs(table, lines_df, "monday"), "parent", "body"
        ) == [
            ("projects/p", None),
            ("projects/p", "a"),
        ]
    assert collect_sorted_tuples(
        loads.read_quarantined_rows(table), "reason", "raw"
    ) == [("broken", '{"cut')]
    assert table.read(only=["2024-01-30"]).count() == 1


def test_invalid_series_fails_load_unless_quarantined(spark, table):
    raw_df = make_raw_df(
        spark,
        "metric_series",
        make_series("m", (0, 1), (1, 2)),
        make_series("m", (0, 1), (1, "high")),
    )
    with pytest.raises(PySparkException, match="reason=value, record_id=2"):
        loads.ingest_metrics(table, raw_df, "poll")
    assert loads.ingest_metrics(table, raw_df, "poll", quarantine=True).count() == 2
    assert collect_sorted_tuples(
        loads.read_quarantined_rows(table), "record_id", "reason"
    ) == [(2, "value")]


def test_merge_logs_keeps_earliest_received_duplicate_across_loads(spark, table):
    entry = {"insertId": "a", "timestamp": rfc3339_ago(9)}
    raw_df = make_raw_df(
        spark,
        "log_entries",
        entry | {"receiveTimestamp": rfc3339_ago(1)},
        {},
        entry | {"receiveTimestamp": rfc3339_ago(2)},
    )
    for load_id, batch_df in enumerate(
        [raw_df.where("entry_id < 3"), raw_df.where("entry_id = 3"), raw_df]
    ):
        loads.merge_logs(table, batch_df, str(load_id))
    assert column(table.read(), "entry_id") == [2, 3]


def test_out_of_order_poll_does_not_overwrite_newer_incident_state(spark, table):
    polls_df = make_raw_df(
        spark,
        "alert_records",
        {"name": "a", "state": "OPEN", "summaryText": "x"},
        {"name": "a", "state": "CLOSED"},
    )
    for record_id in (2, 1):
        loads.merge_incidents(
            table, polls_df.where(f"record_id = {record_id}"), str(record_id)
        )
    assert collect_sorted_tuples(
        table.read(), "state", "summary", "first_polled_at < polled_at"
    ) == [("CLOSED", None, True)]


def test_policy_history_adds_one_version_per_change_and_is_idempotent(
    spark, table, any_group_size
):
    configs = [
        {"displayName": "A"},
        {"display_name": "A"},
        {"displayName": "A", "enabled": False},
        {"displayName": "A"},
        {},
        {},
    ]
    polls_df = make_raw_df(
        spark, "policy_records", *({"name": "p"} | config for config in configs)
    )
    for load_id, condition in enumerate(["record_id <= 3", "true"]):
        loads.merge_policy_history(table, polls_df.where(condition), str(load_id))
    duration_expr = "unix_seconds(valid_to) - unix_seconds(valid_from)"
    assert collect_sorted_tuples(
        table.read(), "version", "record_id", duration_expr
    ) == [(1, 1, 2), (2, 3, 1), (3, 4, 1), (4, 5, None)]


def test_late_poll_is_inserted_into_policy_history_in_order(spark, table):
    polls = [
        {
            "policy": {"name": "p", "displayName": name},
            "polled_at": datetime_ago(-day * 86_400),
        }
        for day, name in enumerate("ABA")
    ]
    for load_id, condition in enumerate(["record_id <> 2", "record_id = 2"]):
        loads.merge_policy_history(
            table,
            make_archive_df(spark, "policy_records", polls).where(condition),
            str(load_id),
        )
    actual = collect_sorted_tuples(
        table.read(), "version", "display_name", "valid_to IS NULL"
    )
    assert actual == [(1, "A", False), (2, "B", False), (3, "A", True)]


def run_stream(
    spark, tmp_path, table_name: str, job, *batches: list[dict]
) -> StoredTable:
    replay(
        (make_archive_df(spark, table_name, rows) for rows in batches),
        table_name,
        str(tmp_path / "inbox"),
        partial(job, folder=str(tmp_path)),
    )
    return get_output_table(spark, str(tmp_path))


def test_log_stream_deduplicates_regardless_of_event_time(spark, tmp_path):
    entries = [
        {"insertId": "a", "timestamp": time}
        for time in ("2200-01-01T00:00:00Z", "1960-01-01T00:00:00Z", rfc3339_ago(0))
    ]

    def make_batch(first_id: int, *batch_entries) -> list[dict]:
        return [
            {"entry_id": entry_id, "entry": entry, "landed_at": datetime_ago(-entry_id)}
            for entry_id, entry in enumerate(batch_entries, first_id)
        ]

    batches = make_batch(1, entries[0], {}, "cut"), make_batch(11, *entries, {}, "cut")
    output_table = run_stream(
        spark, tmp_path, "log_entries", logs.stream_logs, *batches
    )
    assert column(loads.read_valid_rows(output_table), "entry_id") == [1, 2, 12, 13, 14]
    assert column(loads.read_quarantined_rows(output_table), "entry_id") == [3, 15]


@pytest.mark.parametrize(
    ("lateness", "kept"), [(None, [1, 2, 4, 6]), (DAY, [1, 2, 3, 4, 6])]
)
def test_log_stream_stores_late_rows_without_state_store(
    spark, tmp_path, lateness, kept
):
    old_entry, new_entry = (
        {"insertId": name, "timestamp": rfc3339_ago(9 * 86_400)}
        for name in ("old", "new")
    )
    first_batch = [
        {"entry_id": i, "entry": entry, "landed_at": datetime_ago(0)}
        for i, entry in enumerate([old_entry, {}], 1)
    ]
    late_batch = [
        {"entry_id": i, "entry": entry, "landed_at": datetime_ago(5 * 86_400)}
        for i, entry in enumerate([old_entry, new_entry, new_entry, {}, "cut"], 3)
    ]
    output_table = run_stream(
        spark,
        tmp_path,
        "log_entries",
        partial(logs.stream_logs, lateness=lateness),
        first_batch,
        late_batch,
    )
    assert column(loads.read_valid_rows(output_table), "entry_id") == kept
    assert column(loads.read_quarantined_rows(output_table), "entry_id") == [7]
    assert not (tmp_path / "checkpoint/state").exists()


@pytest.mark.parametrize("job", [logs.stream_logs, logs.stream_error_counts])
def test_crash_between_write_and_checkpoint_commit_creates_no_duplicates(
    spark, tmp_path, monkeypatch, job
):
    original_publish = Folder.publish_text

    def publish_then_fail(folder, name, text):
        original_publish(folder, name, text)
        if str(tmp_path) in folder.uri:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Folder, "publish_text", publish_then_fail)
        run_stream(
            spark,
            tmp_path,
            "log_entries",
            job,
            [{"entry": {"insertId": "a", "timestamp": rfc3339_ago(0)}}],
        )
    rows_before = collect_sorted_tuples(get_output_table(spark, str(tmp_path)).read())
    run_available_now(
        job(read_arrivals(spark, str(tmp_path / "inbox"), "log_entries"), str(tmp_path))
    )
    assert (
        len(rows_before) == 1
        and collect_sorted_tuples(get_output_table(spark, str(tmp_path)).read())
        == rows_before
    )


def test_late_error_merges_two_runs_into_one_burst(spark, tmp_path):
    def make_errors(*ages: float) -> list[dict]:
        return [
            {"entry": {"severity": "ERROR", "timestamp": rfc3339_ago(age)}}
            for age in ages
        ]

    run_stream(
        spark,
        tmp_path,
        "log_entries",
        logs.stream_error_runs,
        make_errors(0, 600, 900.000001),
        make_errors(300),
    )
    bursts_df = logs.error_bursts(spark, str(tmp_path))
    assert collect_sorted_tuples(
        bursts_df, "start_time_unix_nano", "end_time_unix_nano", "errors"
    ) == [(NOW - 600 * SECOND, NOW, 3)]


def test_out_of_order_point_does_not_replace_latest(spark, tmp_path):
    batches = [{"series": make_series("m", (0, 1))}], [
        {"series": "cut"},
        {"series": make_series("m", (60, 2))},
    ]
    actual = collect_sorted_tuples(
        run_stream(
            spark, tmp_path, "metric_series", metrics.stream_latest_points, *batches
        ).read(),
        "int_value",
    )
    assert actual == [(1,)]
    assert collect_sorted_tuples(
        StoredTable(spark, str(tmp_path / "quarantine")).read(), "raw"
    ) == [("cut",)]


def test_export_stream_resends_rejected_entries_after_restart(spark, tmp_path):
    failing_transport = ScriptedTransport(tmp_path / "a", lambda request: Response(403))
    ok_transport = ScriptedTransport(tmp_path / "b", lambda request: {})
    job = partial(export.stream_export_logs, project="sink", keep=["row_id"])
    row = {"body": "same"}
    with pytest.raises(StreamingQueryException, match="HTTP 403"):
        run_stream(
            spark,
            tmp_path,
            "otlp_logs",
            partial(job, connection=Connection(failing_transport)),
            [row],
        )
    receipts_df = run_stream(
        spark,
        tmp_path,
        "otlp_logs",
        partial(job, connection=Connection(ok_transport)),
        [row],
    ).read()

    retried_entries, next_entries = (
        request["body"]["entries"] for request in ok_transport.requests()
    )
    assert [request["body"]["entries"] for request in failing_transport.requests()] == [
        retried_entries
    ]
    assert retried_entries[0]["insertId"] != next_entries[0]["insertId"]
    assert collect_sorted_tuples(receipts_df, "status") == [("ok",), ("ok",)]
