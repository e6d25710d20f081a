"""Tests for the live SQL functions and views against a mock service. Entries and tokens are synthetic."""

import json
from collections import Counter
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.errors import PySparkException

from signalyard import Connection, IndexedAnswers, attach, detach, failed_scans
from signalyard.instants import SECOND
from signalyard.plans.settings import NOW
from signalyard.sources import scan_runner
from signalyard.sources.connection import FATAL, Response, Request
from signalyard.sources.live_functions import LiveFunctions
from tests.builders import rfc3339_ago, node, make_series, make_archive_df
from tests.compare import collect_sorted_tuples
from tests.costs import physical_plan
from tests.transports import ScriptedTransport, make_list_entries_handler

SEVERITIES = ("INFO", "WARNING", "ERROR")
ENTRIES = [
    {
        "timestamp": rfc3339_ago(60 * n),
        "severity": SEVERITIES[n % 3],
        "textPayload": f"{n:02d}",
    }
    for n in range(90)
]

# Skewed timestamps: a low-volume day, a one-minute burst, and more entries with the same timestamp than fit on a page.
AGES = [
    *range(0, 86_400, 7200),
    *(40_000 + step / 10 for step in range(600)),
    *[40_030] * 50,
]
BURST_ENTRIES = [
    {"timestamp": rfc3339_ago(age), "textPayload": str(number)}
    for number, age in enumerate(AGES)
]


def expected_bodies(*numbers: int) -> list[tuple]:
    return [(f"{number:02d}",) for number in sorted(numbers)]


@pytest.fixture
def service(tmp_path):
    return ScriptedTransport(
        tmp_path / "service",
        make_list_entries_handler(
            {f"projects/p{number}": ENTRIES for number in range(8)}
        ),
    )


def test_live_logs_is_lazy_and_forwards_filter_unchanged(spark, service):
    LiveFunctions(
        spark, Connection(service, lambda scope: "made-up-token"), now=NOW
    ).register_logs()
    query = """SELECT body FROM live_logs(project => 'p0', filter => 'severity = "WARNING"', start_time => '-1h',
        max_rows => 12, page_size => 5, timeout => 7)"""
    outputs = [
        spark.sql(f"{command} {query}").collect()
        for command in ("DESCRIBE QUERY", "EXPLAIN EXTENDED")
    ]
    assert service.requests() == [] and "made-up-token" not in str(outputs)

    assert collect_sorted_tuples(spark.sql(query)) == expected_bodies(*range(1, 36, 3))
    first, *_ = requests = service.requests()
    assert (
        first["body"]["filter"]
        == f'(severity = "WARNING") AND timestamp >= "{rfc3339_ago(3600)}"'
    )
    assert (first["timeout"], first["headers"]["Authorization"]) == (
        7,
        "Bearer made-up-token",
    )
    assert [request["body"]["pageSize"] for request in requests] == [5, 5, 2]


def test_projects_are_scanned_in_parallel_and_failed_scan_returns_no_rows(
    spark, tmp_path, service, monkeypatch
):
    def fail_last_page(request: Request) -> Response | dict:
        return (
            Response(403)
            if request.scan[2] == "p3" and request.key == "80"
            else service.script(request)
        )

    monkeypatch.setattr(scan_runner, "CHUNK_CHARS", 2000)
    flaky = ScriptedTransport(service.folder, fail_last_page)
    quarantine_path = str(tmp_path / "failed")
    LiveFunctions(spark, Connection(flaky), quarantine=quarantine_path).register_logs()
    result_df = spark.sql(
        """SELECT id, count(DISTINCT body), count(*) FROM range(0, 8, 1, 1) AS projects,
        LATERAL live_logs('p' || id, page_size => 20, scan_id => id) GROUP BY id"""
    )
    assert collect_sorted_tuples(result_df) == [
        (number, 90, 90) for number in range(8) if number != 3
    ]
    assert collect_sorted_tuples(failed_scans(spark, quarantine_path)) == [
        (3, "entries", "p3", "HTTP 403")
    ]
    assert (
        len(flaky.requests()) == 40
        and len({request["task"] for request in flaky.requests()}) == 4
    )


@pytest.mark.parametrize(
    "options", ["start_time => '-1d', end_time => 'now'", "order_by => 'timestamp asc'"]
)
def test_skewed_scan_is_split_across_tasks_without_duplicates(spark, tmp_path, options):
    service = ScriptedTransport(
        tmp_path, make_list_entries_handler({"projects/p": BURST_ENTRIES})
    )
    LiveFunctions(spark, Connection(service), now=NOW).register_logs()
    result_df = spark.sql(
        f"SELECT int(body) FROM live_logs('p', page_size => 20, split_after => 2, {options})"
    )
    assert sorted(number for (number,) in result_df.collect()) == list(
        range(len(BURST_ENTRIES))
    )
    requests_per_task = Counter(request["task"] for request in service.requests())
    assert (
        len(requests_per_task) >= 5
        and max(requests_per_task.values()) <= requests_per_task.total() / 3
    )


def test_failed_split_fails_entire_scan_without_affecting_others(spark, tmp_path):
    list_entries = make_list_entries_handler(
        {"projects/p": BURST_ENTRIES, "projects/q": BURST_ENTRIES}
    )
    quarantine_path = str(tmp_path / "failed")

    def fail_oldest_split(request: Request) -> Response | dict:
        is_oldest = (
            rfc3339_ago(40_060).encode() in request.body
            and rfc3339_ago(40_000).encode() not in request.body
        )
        return (
            Response(400)
            if is_oldest and request.scan[2] == "p"
            else list_entries(request)
        )

    LiveFunctions(
        spark,
        Connection(ScriptedTransport(tmp_path / "service", fail_oldest_split)),
        quarantine=quarantine_path,
    ).register_logs()
    result_df = spark.sql(
        f"""SELECT name, count(*), count(DISTINCT body) FROM VALUES 'p', 'q' AS projects(name),
        LATERAL live_logs(name, NULL, '{rfc3339_ago(40_060)}', '{rfc3339_ago(40_000)}', page_size => 50, split_after => 2) GROUP BY 1"""
    )
    assert collect_sorted_tuples(result_df) == [("q", 650, 650)]
    assert collect_sorted_tuples(
        failed_scans(spark, quarantine_path), "project", "reason"
    ) == [("p", "HTTP 400")]


def test_repeated_query_includes_new_entries(spark, tmp_path):
    count_file = tmp_path / "count"
    service = ScriptedTransport(
        tmp_path / "service",
        lambda request: {"entries": ENTRIES[: int(count_file.read_text())]},
    )
    LiveFunctions(spark, Connection(service), now=NOW).register_logs()
    for num_entries in (0, 3):
        count_file.write_text(str(num_entries))
        assert collect_sorted_tuples(
            spark.sql("SELECT body FROM live_logs('p')")
        ) == expected_bodies(*range(num_entries))


def test_invalid_argument_or_failed_scan_fails_query(spark, service):
    LiveFunctions(spark, Connection(service), now=NOW).register_logs()
    invalid_calls = {
        "live_logs()": "give a project",
        "live_logs('p0', start_time => 'soon')": "RFC 3339",
        "range(3), LATERAL live_logs('p0', page_size => int(999 + id))": "page_size",
    }
    for call, message in invalid_calls.items():
        with pytest.raises(PySparkException, match=message):
            spark.sql(f"SELECT body FROM {call}").collect()
    assert service.requests() == []
    with pytest.raises(PySparkException, match="no such parent"):
        spark.sql(
            "SELECT body FROM live_logs('p0', resource_names => array('folders/1'))"
        ).collect()


@pytest.mark.parametrize("reported", [False, True])
def test_live_metrics_forwards_options_and_fails_scan_on_malformed_series(
    spark, tmp_path, reported
):
    valid = make_series("m", (0, 1), (60, 2))
    pages = {
        "good": [valid, valid],
        "bad": [valid, {"metric": {"type": "m"}}],
        "stray": [valid, 7],
    }
    service = ScriptedTransport(
        tmp_path / "service", lambda request: {"timeSeries": pages[request.scan[2]]}
    )
    quarantine_path = str(tmp_path / "failed") if reported else None
    LiveFunctions(
        spark, Connection(service), now=NOW, quarantine=quarantine_path
    ).register_metrics()

    call = "live_metrics('good', 'x = \"y\"', per_series_aligner => 'ALIGN_ANY', max_rows => 3)"
    points = collect_sorted_tuples(
        spark.sql(f"SELECT int_value, metric_attributes FROM {call}")
    )
    assert [
        (value, json.loads(text)["perSeriesAligner"]) for value, text in points
    ] == [(value, "ALIGN_ANY") for value in (1, 1, 2)]
    (query_params,) = (
        parse_qs(urlsplit(request["url"]).query) for request in service.requests()
    )
    assert (query_params["filter"], query_params["interval.startTime"]) == (
        ['x = "y"'],
        [rfc3339_ago(900)],
    )

    query = "SELECT p, int_value FROM VALUES 'good', 'bad', 'stray' AS projects(p), LATERAL live_metrics(p, 'x')"
    if reported:
        assert collect_sorted_tuples(spark.sql(query)) == [
            ("good", value) for value in (1, 1, 2, 2)
        ]
        assert collect_sorted_tuples(
            failed_scans(spark, quarantine_path), "project"
        ) == [("bad",), ("stray",)]
    else:
        with pytest.raises(PySparkException, match="reason=points, project=bad"):
            spark.sql("SELECT count(*) FROM live_metrics('bad', 'x')").collect()


def test_live_view_filter_pushdown_is_isolated_per_query(spark, service):
    attach(
        spark,
        "shop",
        Connection(service),
        now=NOW,
        project="p0",
        filter="a OR b",
        start_time="-10m",
    )
    base_filter = f'(a OR b) AND timestamp >= "{rfc3339_ago(600)}"'
    cases = {
        "severity_text = 'ERROR'": (
            expected_bodies(2, 5, 8),
            [f'{base_filter} AND severity = "ERROR"'],
        ),
        f"time_unix_nano < {NOW - 500 * SECOND}": (
            expected_bodies(9, 10),
            [f'{base_filter} AND timestamp <= "{rfc3339_ago(500)}"'],
        ),
        "severity_text = 'ERROR' OR body = '00'": (
            expected_bodies(0, 2, 5, 8),
            [base_filter],
        ),
        f"time_unix_nano < {NOW - 700 * SECOND}": ([], []),
        "true": (expected_bodies(*range(11)), [base_filter]),
    }
    # Plan all queries before running any: a shared reader would retain the filters of the last query planned.
    queries = {
        condition: spark.sql(f"SELECT body FROM shop_logs_entries WHERE {condition}")
        for condition in cases
    }
    assert (
        all("BatchScan" in physical_plan(query) for query in reversed(queries.values()))
        and not service.requests()
    )
    for condition, expected in cases.items():
        offset = len(service.requests())
        actual = sorted(map(tuple, queries[condition].collect()))
        assert (
            actual,
            [request["body"]["filter"] for request in service.requests()[offset:]],
        ) == expected
    detach(spark, "shop")
    assert not spark.catalog.tableExists("shop_logs_entries")


def test_live_view_referenced_twice_in_one_query_returns_all_rows(spark, service):
    attach(spark, "shop", Connection(service), now=NOW, project="p0", start_time="-5m")
    errors_sql = "SELECT body FROM shop_logs_entries WHERE severity_text = 'ERROR'"
    union_sql = f"{errors_sql} UNION ALL SELECT body FROM shop_logs_entries WHERE severity_text = 'INFO'"
    assert collect_sorted_tuples(spark.sql(union_sql)) == expected_bodies(0, 2, 3, 5)
    assert all(
        '(severity = "ERROR" OR severity = "INFO")' in request["body"]["filter"]
        for request in service.requests()
    )
    assert collect_sorted_tuples(
        spark.sql(
            f"SELECT body FROM shop_logs_entries WHERE body NOT IN ({errors_sql})"
        )
    ) == expected_bodies(0, 1, 3, 4)
    attach(spark, "shop", Connection(service), now=NOW, project="p0", max_rows=4)
    assert (
        collect_sorted_tuples(spark.sql(errors_sql)) == expected_bodies(2)
        and "filter" not in service.requests()[-1]["body"]
    )


def test_indexed_responses_are_replayed_in_fetch_order(spark):
    pages = [
        {"page_token": token, "status": status}
        for token, status in [(None, 503), ("", 404), (None, 200)]
    ]
    pages += [
        {"scan_id": 2, "page_token": str(n), "status": 200, "body": f"{n} {7**n}" * 9}
        for n in range(2000)
    ]
    transport = IndexedAnswers.of(make_archive_df(spark, "api_pages", pages))

    def send(scan_id: int, cursor: str | None, attempt: int = 0) -> Response:
        return transport.send(
            Request(
                "GET", "", key=cursor, scan=(scan_id, "entries", "p"), attempt=attempt
            )
        )

    assert [send(1, None, attempt).status for attempt in range(3)] == [503, 200, None]
    assert all(send(2, str(n)).body.startswith(b"%d " % n) for n in range(0, 2000, 40))
    assert send(3, None).failure == FATAL
