"""End-to-end job tests on small synthetic datasets, with hand-computed expected results."""

import json

import pytest

from signalyard.instants import HOUR, MINUTE, SECOND
from signalyard.plans import exports, incidents, inventory, logs, topology
from signalyard.plans.settings import NOW
from tests.builders import (
    rfc3339_ago,
    encode_edge,
    datetime_ago,
    node,
    make_series,
    encode_snapshot,
    write_archive,
)
from tests.compare import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on an archive of the given ``entries`` and other tables."""

    def run_job(job, *entries: dict | str, **tables: list[dict]):
        default_tables = {"log_entries": [{"entry": entry} for entry in entries]}
        return job(spark, str(write_archive(tmp_path, **default_tables | tables)))

    return run_job


def make_log_entry(age: float | None, service: str | None = None, **fields) -> dict:
    return {
        "timestamp": None if age is None else rfc3339_ago(age),
        "labels": {"service": service},
    } | fields


def request(age: float, status: int, latency: str | None = None, **fields) -> dict:
    return make_log_entry(
        age, "api", httpRequest={"status": status, "latency": latency}, **fields
    )


def make_metric_point(time_nanos: int, name: str = "load", **fields) -> dict:
    return {"name": name, "time_unix_nano": time_nanos, "double_value": 1.0} | fields


def node_id(service: str) -> str:
    return f"//fleet.example/projects/p/services/{service}"


def test_http_health_deduplicates_replays_and_excludes_null_latency_from_percentiles(
    run,
):
    replayed = request(9, 500, "4s", insertId="a")
    rows = [
        request(1, 200, "1s"),
        request(2, 499, "2s"),
        request(3, 200, "3s"),
        request(3600, 503),
        replayed,
        replayed,
    ]
    assert collect_sorted_tuples(
        run(
            logs.service_http_health, *rows, request(0, 200), make_log_entry(5, "api")
        ).drop("parent")
    ) == [
        ("api", datetime_ago(3600), 5, 2, 0.4, 2.0, 4.0, 4.0),
        ("api", datetime_ago(0), 1, 0, 0.0, None, None, None),
    ]


def test_burn_rates_use_whole_hour_lookback_windows(run):
    rows = [
        request(hours * 3600, status)
        for hours, status in [(24, 500), (23, 500), (6, 200), (5, 500), (0, 200)]
    ]
    assert collect_sorted_tuples(run(logs.slo_burn_rates, *rows))[-1][2:] == (
        datetime_ago(0),
        0.0,
        500.0,
        500.0,
        4,
    )


def test_trace_summary_merges_short_and_fully_qualified_trace_ids(run):
    rows = [
        make_log_entry(None, "batch", trace="t", severity="CRITICAL"),
        make_log_entry(9, "web", trace="projects/p/traces/t", spanId="1"),
        make_log_entry(8, "db", trace="t", spanId="1", severity="ERROR"),
        make_log_entry(7, "", trace="t", spanId=""),
        make_log_entry(6, "lost", trace="a/b"),
    ]
    (summary,) = collect_sorted_tuples(run(logs.trace_summaries, *rows))
    assert summary == (
        "t",
        4,
        1,
        3,
        NOW - 9 * SECOND,
        NOW - 7 * SECOND,
        21,
        "web",
        "db",
    )


def test_unfinished_operation_has_null_duration(run):
    rows = [
        make_log_entry(10, operation={"id": operation_id, "first": True})
        for operation_id in "ab"
    ]
    rows += [
        make_log_entry(7.5, operation={"id": "a", "last": True}),
        make_log_entry(5, operation={"id": "b"}, severity="ERROR"),
    ]
    actual = collect_sorted_tuples(
        run(logs.operation_durations, *rows), "operation_id", "seconds", "failed"
    )
    assert actual == [("a", 2.5, False), ("b", None, True)]


def test_delivery_is_late_or_oversized_only_above_threshold(run):
    raw_entries = [
        json.dumps(make_log_entry(age, insertId="a")) for age in (600, 600, 600.000001)
    ]
    raw_entries += ["{}".ljust(256 * 1024), "{}".ljust(256 * 1024 + 1), "cut"]
    report_df = run(
        logs.log_delivery_report,
        log_entries=[
            {"entry": entry, "landed_at": datetime_ago(0)} for entry in raw_entries
        ],
    )
    assert collect_sorted_tuples(report_df) == [
        ("projects/p", None, 6, sum(map(len, raw_entries)), 1, 1, 1, 1, 600.000001)
    ]


def test_errors_differing_only_in_numbers_share_a_signature(run):
    messages = ["order 17 failed\nat line 3", "order a9f failed", "order x failed"]
    rows = [
        make_log_entry(age, severity="ERROR", textPayload=message)
        for age, message in enumerate(messages)
    ]
    assert collect_sorted_tuples(
        run(
            logs.error_groups,
            *rows,
            make_log_entry(5, severity="WARNING", textPayload=messages[0]),
        )
    ) == [
        (None, "order # failed", 2, 1, NOW - SECOND, NOW, 1),
        (None, "order x failed", 1, 1, NOW - 2 * SECOND, NOW - 2 * SECOND, 3),
    ]


def test_log_count_ranking_breaks_ties_by_label_with_nulls_last(run):
    rows = [
        make_log_entry(1, "b", severity="INFO"),
        make_log_entry(1, "a", severity="INFO"),
        make_log_entry(1),
        "cut",
    ]
    assert collect_sorted_tuples(
        run(logs.log_counts, *rows), "dimension", "position", "label", "entries"
    ) == [
        ("all", 1, None, 3),
        ("service", 1, "a", 1),
        ("service", 2, "b", 1),
        ("service", 3, None, 1),
        ("severity", 1, "INFO", 2),
        ("severity", 2, None, 1),
    ]


def test_audit_thresholds_have_nanosecond_precision(run):
    min_time = NOW - 25 * HOUR
    max_time = NOW + 5 * MINUTE
    rows = [
        make_metric_point(timestamp, f"m{index}")
        for index, timestamp in enumerate(
            [min_time - 1, min_time, max_time, max_time + 1]
        )
    ]
    rows += [
        make_metric_point(timestamp)
        for timestamp in (
            NOW,
            NOW + 5 * SECOND,
            NOW + 10 * SECOND - 1,
            NOW + 10 * SECOND - 1,
        )
    ]
    audit_rows = collect_sorted_tuples(
        run(exports.audit_points, otlp_metrics=rows),
        "point_id",
        "too_old",
        "too_new",
        "too_close",
    )
    assert [
        [row[0] for row in audit_rows if row[flag_index]] for flag_index in (1, 2, 3)
    ] == [[1], [4], [7, 8]]


def test_metric_descriptor_is_inferred_from_earliest_point(run):
    rows = [
        make_metric_point(5, metric_attributes='{"b":"1"}'),
        make_metric_point(1, unit="s", metric_attributes='{"a":"1"}'),
        make_metric_point(6),
    ]
    rows.append(make_metric_point(7, double_value=None, int_value=1))
    assert collect_sorted_tuples(
        run(exports.metric_descriptors, otlp_metrics=rows)
    ) == [("custom.googleapis.com/load", "GAUGE", "DOUBLE", "s", None, ["a"], 3, 4, 2)]


def test_logs_to_metrics_uses_end_inclusive_windows(run):
    rows = [make_log_entry(age, "", severity="warn") for age in (0, 299.5, 300, None)]
    labels = '{"parent":"projects/p","severity":"WARNING"}'
    assert collect_sorted_tuples(
        run(exports.logs_to_metrics, *rows).drop("metric_type")
    ) == [
        (labels, NOW - 10 * MINUTE, NOW - 5 * MINUTE, 1),
        (labels, NOW - 5 * MINUTE, NOW, 2),
    ]


def test_rollups_average_gauges_for_windows_in_accepted_time_range(run):
    min_time = NOW - 25 * HOUR
    rows = [
        make_metric_point(min_time - 5 * MINUTE),
        make_metric_point(min_time - 5 * MINUTE + 1),
        make_metric_point(min_time, double_value=None, int_value=4),
    ]
    rows += [
        make_metric_point(NOW + 5 * MINUTE + 1),
        make_metric_point(NOW, metric_kind="DELTA", start_time_unix_nano=1),
    ]
    exported_df = run(exports.metric_rollup_export, otlp_metrics=rows)
    assert collect_sorted_tuples(
        exported_df, "time_unix_nano", "double_value", "source_points"
    ) == [(min_time, 2.5, 2)]


def test_log_round_trip_preserves_exported_values(run):
    base_row = {
        "time_unix_nano": NOW + 1,
        "trace_id": "t",
        "span_id": "s",
        "flags": 1,
        "service_name": "api",
    }
    rows = [
        base_row | {"severity_text": "fatal", "body": 'say "é"'},
        {"observed_time_unix_nano": 7, "flags": 1},
    ]
    assert collect_sorted_tuples(
        run(exports.log_round_trip, otlp_logs=[*rows, {"log_attributes": "cut"}])
    ) == [
        (7, None, None, None, None, None, None, 0, "DEFAULT", None),
        (NOW + 1, "t", "s", 1, "api", None, None, 21, "CRITICAL", 'say "é"'),
    ]


def test_metric_round_trip_preserves_exported_values(run):
    counter = make_metric_point(
        9,
        "n",
        metric_kind="CUMULATIVE",
        double_value=None,
        int_value=2**63 - 1,
        service_name="api",
    )
    rows = [
        row | {"start_time_unix_nano": 1}
        for row in (
            counter,
            make_metric_point(5, unit="s"),
            make_metric_point(5, "bad name"),
        )
    ]
    assert collect_sorted_tuples(run(exports.metric_round_trip, otlp_metrics=rows)) == [
        ("custom.googleapis.com/load", "s", 5, None, None, 1.0, None, None, None),
        ("custom.googleapis.com/n", None, 9, 1, 2**63 - 1, None, "api", None, None),
    ]


def test_open_incidents_join_to_latest_policy_version(run):
    alerts = [
        {"name": name, "policy": {"name": policy}}
        for name, policy in ("ad", "ad", "bx", "cd")
    ]
    policies = [
        {"name": "d", "displayName": "Old"},
        {"name": "d", "displayName": "Disk", "enabled": False},
    ]
    result_df = run(
        incidents.incidents_with_policies,
        alert_records=[
            {"alert": alert} for alert in [*alerts, {"name": "c", "state": "CLOSED"}]
        ],
        policy_records=[{"policy": policy} for policy in policies],
    )
    assert collect_sorted_tuples(
        result_df, "alert_name", "policy_found", "display_name"
    ) == [("a", True, "Disk"), ("b", False, None)]


def test_incidents_correlate_transitively_over_undirected_call_edges(run):
    graph = encode_snapshot(
        *map(node, map(node_id, "abc")),
        *(encode_edge(node_id(source), node_id("b")) for source in "ac"),
    )
    incident_ages = [("c", 1900), ("b", 1300), ("a", 700), ("a", 700), ("a", 99.999)]
    incident_ages += [("x", 700), ("x", 100), ("", 700), ("a", None)]
    alerts = [
        {
            "alert": {
                "name": str(index),
                "openTime": age and rfc3339_ago(age),
                "metadata": {"userLabels": {"service": service}},
            }
        }
        for index, (service, age) in enumerate(incident_ages)
    ]
    result_df = run(
        topology.correlate_incidents,
        alert_records=alerts,
        topology_snapshots=[{"content": graph}],
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "alert_name", "outage_id", "outage_incidents", "outage_services"
        )
    ] == [
        *[("0", 4, 3)] * 4,
        ("4", 1, 1),
        *[("5", 2, 1)] * 2,
        ("7", 1, 0),
        ("8", 1, 1),
    ]


def test_service_map_is_reconciled_against_traces(run):
    graph = encode_snapshot(
        *map(node, map(node_id, "abc")),
        *(encode_edge(node_id("a"), node_id(target)) for target in "abc"),
    )
    spans = [
        (9, "a", "1"),
        (8, "b", "2"),
        (7, "b", "3"),
        (6, "c", "4"),
        (5, "a", "1"),
        (4, "a", ""),
    ]
    rows = [
        make_log_entry(age, service, trace=trace_id, spanId=span_id)
        for trace_id in ("t", "u", "000")
        for age, service, span_id in spans
    ]
    assert collect_sorted_tuples(
        run(
            topology.reconcile_service_map,
            *rows,
            topology_snapshots=[{"content": graph}],
        )
    ) == [
        (node_id("a"), node_id("b"), "confirmed", 2, 2, NOW - 8 * SECOND),
        (node_id("a"), node_id("c"), "unobserved", 0, 0, None),
        (node_id("b"), node_id("c"), "unmapped", 2, 2, NOW - 6 * SECOND),
    ]


def test_dropping_label_merges_series_with_those_missing_that_label(run):
    label_sets = [
        {"pod": "1", "zone": "a"},
        {"pod": "2", "zone": "a"},
        {"zone": "a"},
        {"pod": "", "zone": "b"},
    ]
    records = [
        {"series": make_series("m", (0, 1), labels=labels)} for labels in label_sets
    ]
    result_df = run(inventory.metric_label_cardinality, metric_series=records)
    assert collect_sorted_tuples(result_df.drop("project", "name", "side")) == [
        ("pod", 4, 3, 3, "", 1, 2),
        ("zone", 4, 4, 2, "a", 3, 4),
    ]


def test_resource_inventory_joins_signals_regardless_of_label_order(run):
    vm, reordered_vm = (
        {"type": "vm", "labels": labels}
        for labels in ({"a": "1", "b": "2"}, {"b": "2", "a": "1", "n": 3})
    )
    alert = {
        "name": "i",
        "state": "CLOSED",
        "resource": vm,
        "metadata": {"userLabels": {"service": "db"}},
    }
    result_df = run(
        inventory.resource_inventory,
        *[make_log_entry(30, "web", resource=vm, insertId="x")] * 2,
        make_log_entry(None, "", resource=reordered_vm),
        make_log_entry(5, "web", resource={"labels": {"a": "1"}}),
        metric_series=[
            {"series": make_series("m", (60, 1), (0, 2), resource=resource)}
            for resource in (reordered_vm, {"type": "VM"})
        ],
        alert_records=[{"alert": alert}],
    )
    assert collect_sorted_tuples(result_df) == [
        ("VM", "{}", 0, 1, 0, 0, [], NOW - MINUTE, None, NOW),
        (
            "vm",
            '{"a":"1","b":"2"}',
            2,
            1,
            1,
            0,
            ["db", "web"],
            NOW - MINUTE,
            NOW - 30 * SECOND,
            NOW,
        ),
    ]


def test_schema_profile_detects_field_type_drift(run):
    payloads = {
        40: {"n": 1},
        30: {"n": 2, "gone": None},
        20: {"n": "3"},
        10: {"n": None},
        0: {},
    }
    entries = (
        {
            "timestamp": rfc3339_ago(age),
            "resource": {"labels": {"job": "api"}},
            "jsonPayload": payload,
        }
        for age, payload in payloads.items()
    )
    assert collect_sorted_tuples(run(inventory.log_schema_profile, *entries)) == [
        (
            "api",
            "gone",
            1,
            0.2,
            ["null"],
            "null",
            0,
            NOW - 30 * SECOND,
            NOW - 30 * SECOND,
        ),
        (
            "api",
            "n",
            4,
            0.8,
            ["null", "number", "string"],
            "number",
            1,
            NOW - 40 * SECOND,
            NOW - 10 * SECOND,
        ),
    ]
