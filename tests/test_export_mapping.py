"""Tests for mapping flat rows to log entries, time series and requests, using synthetic rows."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from signalyard.functions.sql import select
from signalyard.plans import exports
from signalyard.sinks import batching, conform, log_entries, points
from tests.builders import make_df
from tests.compare import column, collect_dicts, collect_sorted_tuples


def collect_log_entries(df, **options) -> list[dict]:
    prepared = log_entries.with_insert_id(
        log_entries.prepare_logs(df, "sink", **options)
    )
    return [
        json.loads(text)
        for (text,) in collect_sorted_tuples(
            select(prepared, entry=log_entries.ENTRY_JSON)
        )
    ]


def collect_quarantine_reasons(spark, ddl: str, rows: list[dict]) -> list:
    df = make_df(
        spark, f"id INT, {ddl}", [{"id": i} | row for i, row in enumerate(rows)]
    )
    return column(points.prepare_points(df, "sink", ["id"], quarantine=True), "reason")


def test_columns_override_attributes_with_same_name(spark):
    row = {
        "time_unix_nano": 123_456_789,
        "body": "hello",
        "service_name": "api",
        "severity_number": 10,
        "trace_id": "t",
        "flags": 1,
        "resource_attributes": {
            "gcp.resource_type": "vm",
            "gcp.label.project_id": "own",
            "cloud.resource_id": "a/b",
        },
        "log_attributes": {
            "log.record.uid": "u",
            "gcp.label.service_name": "own",
            "gcp.label.team": "x",
            "try": 3,
            "message": "own",
        },
    }
    ddl = ", ".join(
        f"{name} {'BIGINT' if isinstance(value, int) else 'STRING'}"
        for name, value in row.items()
    )
    assert collect_log_entries(make_df(spark, ddl, [row])) == [
        {
            "logName": "projects/sink/logs/a%2Fb",
            "resource": {"type": "vm", "labels": {"project_id": "sink"}},
            "timestamp": "1970-01-01T00:00:00.123456789Z",
            "severity": "INFO",
            "insertId": "u",
            "trace": "t",
            "traceSampled": True,
            "labels": {"service_name": "api", "team": "x"},
            "jsonPayload": {"message": "hello", "service": "api", "try": 3},
        }
    ]


def test_plain_message_maps_to_text_payload_in_default_log(spark):
    df = make_df(
        spark,
        "MESSAGE STRING, `odd.name` INT, severity STRING, status STRING",
        [("hi", 1, None, "error")],
    )
    (entry,) = collect_log_entries(df, now=0, default_log_id="app")
    assert entry.pop("insertId")
    assert entry == {
        "logName": "projects/sink/logs/app",
        "resource": {"type": "global", "labels": {"project_id": "sink"}},
        "timestamp": "1970-01-01T00:00:00Z",
        "severity": "DEFAULT",
        "labels": {},
        "textPayload": "hi",
    }


def test_accepts_map_type_attributes(spark):
    (entry,) = collect_log_entries(
        spark.sql("SELECT map('tries', 2) AS log_attributes")
    )
    assert entry["jsonPayload"] == {"tries": 2}


@pytest.mark.parametrize(
    ("ddl", "value", "nanos"),
    [
        ("timestamp INT", 1500, 1_500_000_000),
        ("timestamp BIGINT", 2**62, None),
        ("time_unix_nano BIGINT", -1, -1),
        ("timestamp TIMESTAMP_NTZ", datetime(1970, 1, 1, 0, 0, 1, 5), 1_000_005_000),
        ("time_unix_nano DATE", date(1970, 1, 2), 86_400 * 10**9),
        ("timestamp STRING", "1970-01-01T01:00:00.000000007+01:00", 7),
    ],
)
def test_converts_time_columns_to_nanoseconds(spark, ddl, value, nanos):
    assert collect_sorted_tuples(
        conform.conform_to_schema(make_df(spark, ddl, [(value,)]), conform.LOG_FIELDS),
        "time_unix_nano",
    ) == [(nanos,)]


def test_generated_insert_ids_are_unique_and_deterministic(spark, any_group_size):
    df = make_df(
        spark,
        "body STRING, host STRING",
        [("same", "a")] * 12 + [("same", "b"), (None, None)],
    )
    runs = [
        sorted(entry["insertId"] for entry in collect_log_entries(df.repartition(n)))
        for n in (1, 3)
    ]
    assert runs[0] == runs[1] and len(set(runs[0])) == 14


def test_metric_names_are_qualified_or_rejected_but_never_rewritten(spark):
    names = {
        " web.hits\t": "custom.googleapis.com/web.hits",
        "work.googleapis.com/hits": "work.googleapis.com/hits",
    }
    names |= {"x" * 178: "custom.googleapis.com/" + "x" * 178} | dict.fromkeys(
        ["a!", "a//b", "a/_b", "x" * 179, "", "a\nb"]
    )
    df = make_df(spark, "id INT, metric STRING", list(enumerate(names)))
    assert column(
        points.prepare_points(df, "sink", ["id"], quarantine=True), "metric_type"
    ) == list(names.values())


def test_quarantine_reason_is_first_failed_check(spark):
    valid_row = {"name": "m", "value": 1.0, "end_time": 2}
    cases = [
        ({}, None),
        ({"name": None, "value": None}, "name"),
        ({"metric_kind": "HISTOGRAM"}, "kind"),
        ({"value": float("nan")}, "value"),
        ({"end_time": None}, "end_time"),
        ({"metric_kind": "cumulative"}, "start_missing"),
        ({"start_time": 3}, "start_after_end"),
        ({"attributes": "[]"}, "attributes"),
        ({"attributes": {"http-method": ""}}, "label_key"),
        ({"attributes": {"gcp.label.Team": "x", "service.name": "y"}}, None),
    ]
    ddl = "name STRING, value DOUBLE, end_time BIGINT, start_time BIGINT, metric_kind STRING, attributes STRING"
    assert collect_quarantine_reasons(
        spark, ddl, [valid_row | overrides for overrides, _ in cases]
    ) == [reason for _, reason in cases]


def test_missing_name_column_or_blank_project_raises(spark):
    with pytest.raises(ValueError, match="name"):
        points.prepare_points(spark.range(1), "sink")
    with pytest.raises(ValueError, match="project"):
        log_entries.prepare_logs(spark.range(1), " ")


def test_passthrough_column_conflicting_with_receipt_column_raises(spark):
    with pytest.raises(ValueError, match="Status"):
        log_entries.prepare_logs(
            spark.sql("SELECT 'ok' AS Status"), "sink", keep=["Status"]
        )


def test_gauge_omits_start_time_and_int64_serializes_as_string(spark):
    ddl = """name STRING, metric_kind STRING, double_value DOUBLE, int_value BIGINT, start_time INT, end_time INT,
        attributes STRING"""
    df = make_df(
        spark,
        ddl,
        [
            ("a", None, 42.5, 1, 1000, 2000, {"N": 3}),
            ("b", "CUMULATIVE", None, 2**63 - 1, 1000, 2000, None),
        ],
    )
    gauge, counter = (
        json.loads(text)
        for (text,) in collect_sorted_tuples(
            select(points.prepare_points(df, "sink"), item=points.SERIES_JSON)
        )
    )
    assert gauge == {
        "metric": {"type": "custom.googleapis.com/a", "labels": {"n": "3"}},
        "resource": {"type": "global", "labels": {"project_id": "sink"}},
        "metricKind": "GAUGE",
        "valueType": "DOUBLE",
        "points": [
            {
                "interval": {"endTime": "1970-01-01T00:00:02Z"},
                "value": {"doubleValue": 42.5},
            }
        ],
    }
    interval = {"startTime": "1970-01-01T00:00:01Z", "endTime": "1970-01-01T00:00:02Z"}
    assert counter["points"] == [
        {"interval": interval, "value": {"int64Value": "9223372036854775807"}}
    ]


def assert_packed_greedily(
    rows: list[dict],
    max_entries: int = batching.MAX_ENTRIES,
    max_bytes: int = batching.MAX_ESTIMATED_BYTES,
):
    for lane in {row["lane"] for row in rows}:
        request_no, sizes = 1, []
        for row in sorted(
            (row for row in rows if row["lane"] == lane),
            key=lambda row: (row["row_id"], row["request_no"]),
        ):
            if sizes and (
                len(sizes) == max_entries
                or sum(sizes) + row["estimated_bytes"] > max_bytes
            ):
                request_no, sizes = request_no + 1, []
            sizes.append(row["estimated_bytes"])
            assert row["request_no"] == request_no


def test_log_batches_split_exactly_at_entry_or_byte_limit(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(9)
    rows = [
        (row_id, rng.choice([1, 1, 1, 1, 50, 99, 100, 250])) for row_id in range(2000)
    ] + [(5000, 1)] * 2000
    checkpointed_df, size = batching.checkpoint_with_row_ids(
        make_df(spark, "row_id BIGINT, estimated_bytes BIGINT", rows)
    )
    batched = collect_dicts(
        batching.batch_logs(
            checkpointed_df, size, ["row_id"], max_entries=5, max_bytes=100
        )
    )
    assert len(batched) == 4000
    assert_packed_greedily(batched, 5, 100)
    assert len({row["lane"] for row in batched if row["row_id"] == 5000}) == 4


def test_metric_batches_are_ordered_and_packed_without_duplicate_series(
    spark, set_conf
):
    rng = random.Random(10)
    lengths = [900, *(rng.choice([1, 2, 5, 40]) for _ in range(200))]
    rows = [
        (f"m{i}", "", "", "", rng.randrange(20))
        for i, length in enumerate(lengths)
        for _ in range(length)
    ]
    ddl = (
        ", ".join(f"{name} STRING" for name in points.EXPORT_SERIES_KEY)
        + ", time_unix_nano BIGINT"
    )
    batched = collect_dicts(
        batching.batch_metrics(
            *batching.checkpoint_with_row_ids(make_df(spark, ddl, rows)), max_series=8
        )
    )
    assert len(batched) == len(rows)

    by_series = defaultdict(list)
    by_lane = defaultdict(list)
    for row in sorted(batched, key=lambda row: row["request_no"]):
        by_series[row["metric_type"]].append(row)
        by_lane[row["lane"]].append(row)
    for group in by_series.values():
        assert [row["series_seq"] for row in group] == list(range(1, len(group) + 1))
        assert [row["time_unix_nano"] for row in group] == sorted(
            row["time_unix_nano"] for row in group
        )
        assert len({row["lane"] for row in group}) == 1 and len(
            {row["request_no"] for row in group}
        ) == len(group)
    for group in by_lane.values():
        batch_sizes = Counter(row["request_no"] for row in group)
        assert (
            sorted(batch_sizes) == list(range(1, len(batch_sizes) + 1))
            and max(batch_sizes.values()) <= 8
        )
        assert (
            len(batch_sizes) <= max(row["series_seq"] for row in group) + len(group) / 8
        )
        assert {(row["request_no"], row["slot"]) for row in group} == {
            (request_no, slot)
            for request_no, size in batch_sizes.items()
            for slot in range(size)
        }


def test_sample_logs_are_packed_greedily(spark, sample):
    assert_packed_greedily(collect_dicts(exports.batch_logs(spark, str(sample))))


def test_sample_entry_json_matches_source_columns(spark, sample):
    for row in collect_dicts(exports.build_log_entries(spark, str(sample))):
        entry = json.loads(row["entry"])
        assert entry["resource"] == {
            "type": row["resource_type"],
            "labels": json.loads(row["resource_labels"]),
        }
        assert (entry["labels"], entry.get("textPayload")) == (
            json.loads(row["labels"]),
            row["text_payload"],
        )
        assert sorted(entry.get("jsonPayload", [])) == (row["payload_keys"] or [])
        assert None not in entry.values()
