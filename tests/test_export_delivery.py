"""Tests for export delivery, failure handling and resumption, using synthetic rows."""

import json
import os
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from signalyard import Connection, Export, FolderTransport, send_logs, send_metrics
from signalyard.plans import exports
from signalyard.sinks.delivery import RequestSender, Destination
from signalyard.sinks.export import ExportError
from signalyard.sinks.line_files import LineFiles
from signalyard.sources.connection import LOST, Response, RetryPolicy, Request
from tests.builders import make_df
from tests.compare import column, collect_dicts, collect_sorted_tuples
from tests.transports import ScriptedTransport


def make_single_series(spark, length: int):
    """Build a single time series, newest point first. Each point requires its own request."""
    return spark.range(length, 0, -1).selectExpr(
        "id", "'m' AS name", "id AS int_value", "id AS time_unix_nano"
    )


def test_rereading_receipts_does_not_resend_logs(spark, tmp_path):
    service = ScriptedTransport(tmp_path / "service", lambda request: {})
    df = spark.range(1001).selectExpr("id", "'same' AS body")
    receipts = send_logs(
        df, "sink", Connection(service), str(tmp_path / "export"), keep=["id"]
    )
    assert (
        Counter(column(receipts, "status"))
        == Counter(column(receipts, "status"))
        == {"ok": 1001}
    )

    requests = service.requests()
    assert {request["url"] for request in requests} == {
        "https://logging.googleapis.com/v2/entries:write"
    }
    actual = [
        (len(request["body"]["entries"]), request["body"]["partialSuccess"])
        for request in requests
    ]
    assert actual == [(1000, False), (1, False)]
    sent = [
        (entry["insertId"], request["key"])
        for request in requests
        for entry in request["body"]["entries"]
    ]
    assert collect_sorted_tuples(receipts, "insert_id", "request_id") == sorted(sent)


def test_invalid_row_fails_export_before_first_write(spark, tmp_path):
    service = ScriptedTransport(tmp_path / "service", lambda request: {})
    df = make_df(spark, "id INT, log_attributes STRING", [(1, "{}"), (2, "not json")])
    args = (df, "sink", Connection(service), str(tmp_path / "export"))
    with pytest.raises(SparkRuntimeException, match="reason=log_attributes, id=2"):
        send_logs(*args, keep=["id"])
    assert service.requests() == []
    receipts = send_logs(*args, keep=["id"], quarantine=True)
    assert collect_sorted_tuples(receipts, "id", "status", "reason", "request_id") == [
        (1, "ok", None, "0-1"),
        (2, "rejected", "log_attributes", None),
    ]
    with pytest.raises(FileExistsError):
        send_logs(*args)


def test_points_of_same_series_are_split_across_requests_in_time_order(spark, tmp_path):
    service = ScriptedTransport(tmp_path / "service", lambda request: {})
    df = make_df(
        spark,
        "name STRING, int_value INT, timestamp INT",
        [(name, ts, ts) for name, ts in zip("aaabb", [3, 1, 2, 2, 1], strict=True)],
    )
    send_metrics(df, "sink", Connection(service), str(tmp_path / "export"))
    assert {request["url"] for request in service.requests()} == {
        "https://monitoring.googleapis.com/v3/projects/sink/timeSeries"
    }
    assert [
        [
            item["metric"]["type"][-1] + item["points"][0]["value"]["int64Value"]
            for item in request["body"]["timeSeries"]
        ]
        for request in service.requests()
    ] == [["a1", "b1"], ["a2", "b2"], ["a3"]]


def test_retries_only_requests_known_to_have_had_no_effect(spark, tmp_path):
    failures = {
        "0-2": Response(503),
        "0-3": Response(None, failure=LOST),
        "0-4": Response(400, b"too old"),
        "0-6": Response(429),
    }
    failing = ScriptedTransport(
        tmp_path / "first", lambda request: failures.get(request.key, {})
    )
    folder = str(tmp_path / "export")
    with pytest.raises(ExportError, match="4 requests"):
        send_metrics(
            make_single_series(spark, 7),
            "sink",
            Connection(failing, wait=lambda seconds: None),
            folder,
            keep=["id"],
        )
    assert [request["key"] for request in failing.requests()] == [
        f"0-{request_no}" for request_no in (1, 2, 3, 4, 5, 6, 6, 6, 6, 6)
    ]
    export = Export(spark, folder)
    assert column(export.receipts(), "status") == [
        "ok",
        "unknown",
        "unknown",
        "refused",
        "ok",
        "pending",
        "pending",
    ]

    recovered = ScriptedTransport(tmp_path / "second", lambda request: {})
    export.deliver(Connection(recovered))
    assert [request["key"] for request in recovered.requests()] == ["0-6", "0-7"]
    assert column(export.receipts(), "reason") == [
        None,
        "HTTP 503",
        "no answer",
        "HTTP 400: too old",
        None,
        None,
        None,
    ]


def test_outage_leaves_remaining_requests_pending(spark, tmp_path):
    export = Export(spark, str(tmp_path / "export"))
    export.plan_metrics(make_single_series(spark, 5), "sink", keep=["id"])
    export.deliver(
        Connection(
            ScriptedTransport(tmp_path / "service", lambda request: Response(500))
        ),
        strict=False,
    )
    assert column(export.receipts(), "status") == ["unknown"] * 3 + ["pending"] * 2


def test_export_resumes_from_saved_state_and_is_noop_once_complete(spark, tmp_path):
    folder = str(tmp_path / "my export")
    outbox = FolderTransport(spark, str(tmp_path / "my outbox"))
    Export(spark, folder).plan_metrics(
        make_single_series(spark, 5), "sink", keep=["id"]
    )
    for max_requests in (2, 0, 0):
        Export(spark, folder).deliver(Connection(outbox), max_requests=max_requests)
    assert column(outbox.items(spark), "request_id", order="accepted_unix_nano") == [
        "0-1",
        "0-2",
        "0-3",
        "0-4",
        "0-5",
    ]
    assert column(Export(spark, folder).receipts(), "run_no") == [1, 1, 2, 2, 2]


def test_task_retry_resends_only_in_flight_request(tmp_path):
    sent_keys = []

    def send(request):
        sent_keys.append(request.key)
        if sent_keys == ["0-1", "0-2", "0-3"]:
            raise SystemExit
        return Response(200)

    sender = RequestSender(
        Destination("entries", "sink"),
        Connection(SimpleNamespace(send=send)),
        RetryPolicy(),
        f"file:{tmp_path}",
        1,
        3,
    )
    queue = [
        {"lane": 0, "request_no": request_no, "body": b"{}"}
        for request_no in (1, 2, 3, 4)
    ]
    with pytest.raises(SystemExit):
        list(sender(iter(queue)))
    (tmp_path / "0" / "cut-short.txt").write_text('{"lane": 0, "request_no": 3, "sta')
    list(sender(iter(queue)))
    assert sent_keys == ["0-1", "0-2", "0-3", "0-3", "0-4"]
    assert sorted(
        json.loads(line)["request_no"]
        for line in LineFiles(f"file:{tmp_path}/0").read()
    ) == [1, 2, 3, 4]


def test_export_recovers_from_worker_crash(spark, tmp_path):
    crash_marker = tmp_path / "died"

    def crash_once(request):
        if request.key == "0-3" and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return {}

    service = ScriptedTransport(tmp_path / "service", crash_once)
    receipts = send_metrics(
        make_single_series(spark, 5),
        "sink",
        Connection(service),
        str(tmp_path / "export"),
        keep=["id"],
    )
    assert column(receipts, "status") == ["ok"] * 5
    assert [request["key"] for request in service.requests()] == [
        "0-1",
        "0-2",
        "0-3",
        "0-3",
        "0-4",
        "0-5",
    ]


def test_partially_written_request_is_ignored(spark, tmp_path):
    outbox = FolderTransport(spark, str(tmp_path))
    outbox.send(
        Request(
            "POST",
            "https://service.example/v2/entries:write",
            b'{"entries":[{}]}',
            key="0-1",
        )
    )
    outbox.close()
    (request_file,) = (tmp_path / "requests").iterdir()
    request_file.write_bytes(request_file.read_bytes() + request_file.read_bytes()[:-3])
    assert collect_sorted_tuples(outbox.items(spark), "request_id", "record") == [
        ("0-1", "{}")
    ]


def test_simulated_outage_produces_no_duplicates(spark, sample):
    rows = collect_dicts(exports.send_with_lost_answers(spark, str(sample)))
    assert Counter(row["signal"] for row in rows) == {
        signal: spark.read.parquet(f"{sample}/otlp_{signal}s.parquet").count()
        for signal in ("log", "metric")
    }
    assert {(row["status"], row["attempts"], row["arrivals"]) for row in rows} == {
        ("ok", 1, 1),
        ("ok", 2, 1),
        *(
            (status, 1, arrivals)
            for status in ("unknown", "refused")
            for arrivals in (0, 1)
        ),
        ("rejected", None, 0),
    }
