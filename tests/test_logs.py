"""Tests for log normalization and filtering, using synthetic entries."""

import json

import pytest

from signalyard import normalize_logs, schemas
from signalyard.operators import attributes, filters, logs
from signalyard.operators.filters import LogFilter
from signalyard.operators.union import union_telemetry
from signalyard.plans.settings import NOW
from tests.builders import rfc3339_ago, make_df, make_raw_df
from tests.compare import column, collect_dicts, collect_sorted_tuples


def collect_entry_field(spark, name: str, *entries) -> list:
    return column(
        logs.entry_fields(make_raw_df(spark, "log_entries", *entries), name), name
    )


def test_normalize_logs_maps_full_entry_to_log_schema(spark):
    entry = {
        "insertId": "id-1",
        "logName": "projects/shop/logs/app%2Fmain",
        "resource": {
            "type": "k8s_container",
            "labels": {"namespace_name": "edge", "pod_name": "web-1"},
        },
        "timestamp": "1970-01-01T00:00:01.000000789Z",
        "severity": "ERROR",
        "labels": {"ownerTeam": "blue"},
        "httpRequest": {
            "requestMethod": "GET",
            "status": 503,
            "responseSize": "12",
            "latency": "0.25s",
        },
        "sourceLocation": {"file": "main.py", "line": "7"},
        "operation": {"id": "op", "last": False},
        "jsonPayload": {
            "message": "out of stock",
            "service": "cart",
            "retry": None,
            "cost": {"z": 2.50, "a": ""},
        },
        "trace": "projects/shop/traces/abc",
        "spanId": "01",
        "traceSampled": True,
    }
    logs_df = normalize_logs(make_df(spark, "entry STRING", [(entry,)]))
    assert [(name, dtype.upper()) for name, dtype in logs_df.dtypes] == list(
        schemas.LOGS.items()
    )
    assert {
        name: value
        for name, value in collect_dicts(logs_df)[0].items()
        if value is not None
    } == {
        "time_unix_nano": 1_000_000_789,
        "observed_time_unix_nano": 1_000_000_789,
        "trace_id": "abc",
        "span_id": "01",
        "service_name": "cart",
        "service_namespace": "edge",
        "service_instance_id": "web-1",
        "severity_number": 17,
        "severity_text": "ERROR",
        "body": "out of stock",
        "resource_attributes": '{"gcp.project":"shop","cloud.resource_id":"app%2Fmain",'
        '"gcp.resource_type":"k8s_container","gcp.label.namespace_name":"edge","gcp.label.pod_name":"web-1"}',
        "log_attributes": '{"log.record.uid":"id-1","gcp.label.owner_team":"blue","http.request.method":"GET",'
        '"http.response.status_code":503,"http.response.body.size":12,"http.request.server.duration":0.25,'
        '"code.file.path":"main.py","code.line.number":7,"gcp.operation.id":"op","gcp.operation.last":false,'
        '"message":"out of stock","service":"cart","retry":null,"cost":{"z":2.5,"a":""}}',
        "flags": 1,
    }


def test_empty_entry_yields_nulls_and_malformed_entry_is_dropped(spark):
    logs_df = normalize_logs(make_df(spark, "entry STRING", [("{}",), ("{",), (None,)]))
    assert collect_sorted_tuples(logs_df) == [(None,) * 18]


def test_severity_numbers(spark):
    levels = {
        "DEFAULT": 0,
        "DEBUG": 5,
        "INFO": 9,
        "notice": 10,
        "Warning": 13,
        "ERROR": 17,
        "CRITICAL": 21,
        "ALERT": 22,
    }
    levels |= {"EMERGENCY": 24, "FATAL": 0, " ERROR": 0, "ınfo": 0, 400: None}
    assert collect_entry_field(
        spark, "severity_number", *({"severity": level} for level in levels)
    ) == list(levels.values())


def test_trace_ids(spark):
    traces = {
        "projects/p/traces/ab": "ab",
        "ab": "ab",
        "x/y": None,
        "p/traces/": None,
        "": None,
    }
    assert collect_entry_field(
        spark, "trace_id", *({"trace": trace} for trace in traces)
    ) == list(traces.values())


def test_field_fallback_stops_at_empty_string_and_skips_wrong_type(spark):
    entries = [
        {"jsonPayload": {"service": 7}, "labels": {"service": "x"}},
        {
            "resource": {"labels": {"service_name": "", "job": "j"}},
            "jsonPayload": {"message": "", "msg": "later"},
        },
        {
            "resource": {"labels": {"job": "j"}},
            "jsonPayload": [],
            "protoPayload": {"b": 1, "a": 2},
        },
    ]
    assert collect_entry_field(spark, "service_name", *entries) == ["x", "", "j"]
    assert collect_entry_field(spark, "body", *entries) == [
        '{"service":7}',
        None,
        '{"b":1,"a":2}',
    ]


def test_labels_are_snake_cased_and_duplicate_keys_keep_first_value(spark):
    labels = {
        "podName": "a",
        "pod_name": "b",
        "MyURL": "c",
        "cores": 4,
        "rack": "",
        "net.PeerÄ": "d",
    }
    payload = {"gcp.label.pod_name": "taken", "gcp.label.rack": ""}
    assert collect_entry_field(
        spark,
        "log_attributes",
        {"labels": labels, "jsonPayload": payload},
        {"protoPayload": {"a": 1}},
    ) == [
        '{"gcp.label.pod_name":"a","gcp.label.my_u_r_l":"c","gcp.label.net.peerÄ":"d","gcp.label.rack":""}',
        None,
    ]


def test_log_name_requires_parent_and_log_id(spark):
    names = [
        "folders/12/logs/a%2Fb",
        "billingAccounts/x/logs/a/logs/b",
        "projects/p/logs/",
        "projects//logs/a/logs/b",
    ]
    assert collect_entry_field(
        spark, "resource_attributes", *({"logName": name} for name in names)
    ) == [
        '{"gcp.folder":"12","cloud.resource_id":"a%2Fb"}',
        '{"gcp.billing_account":"x","cloud.resource_id":"a/logs/b"}',
        None,
        None,
    ]


def test_protocol_and_latency(spark):
    requests = [
        {"protocol": "HTTP/1.1", "latency": "0.25s"},
        {"protocol": "H2", "latency": "0.25"},
        {"protocol": "HTTP/"},
    ]
    assert [
        json.loads(text)
        for text in collect_entry_field(
            spark, "log_attributes", *({"httpRequest": r} for r in requests)
        )
    ] == [
        {
            "http.request.server.duration": 0.25,
            "network.protocol.name": "http",
            "network.protocol.version": "1.1",
        },
        {"network.protocol.name": "h2"},
        {"network.protocol.name": "http/"},
    ]


def test_large_body_is_not_truncated(spark):
    body = 'a "quoted" \\ line with 1.50, and 😀\n' * 60_000
    assert collect_entry_field(
        spark,
        "body",
        json.dumps({"textPayload": body})[:-1] + ',"jsonPayload":{"n":1.50}}',
    ) == [body]


def test_payload_preserves_number_formatting_when_another_field_has_wrong_type(spark):
    entries = [
        '{"labels":[1],"jsonPayload":{"n":1.50,"o":[1e3]}}',
        '{"resource":7,"protoPayload":{"n":0.0001}}',
    ]
    assert collect_entry_field(spark, "body", *entries) == [
        '{"n":1.50,"o":[1e3]}',
        '{"n":0.0001}',
    ]


def test_deduplication_keeps_earliest_received_and_all_unkeyed_entries(spark):
    entries = [
        {
            "insertId": "a",
            "timestamp": "2024-01-01T01:00:00+01:00",
            "receiveTimestamp": rfc3339_ago(1),
        },
        {
            "insertId": "a",
            "timestamp": "2024-01-01T00:00:00Z",
            "receiveTimestamp": rfc3339_ago(2),
        },
        *[{"insertId": "a"}] * 2,
        *[{"insertId": "", "timestamp": rfc3339_ago(0)}] * 2,
    ]
    assert column(
        logs.distinct_entries(make_raw_df(spark, "log_entries", *entries)), "entry_id"
    ) == [2, 3, 4, 5, 6]


def test_time_window_is_inclusive_and_resource_names_override_project(spark):
    times = [
        rfc3339_ago(60.000000001),
        rfc3339_ago(60),
        rfc3339_ago(0),
        rfc3339_ago(-1e-9),
        "never",
    ]
    entries = [{"timestamp": time, "logName": "folders/1/logs/x"} for time in times]
    raw_df = make_raw_df(
        spark,
        "log_entries",
        *entries,
        {"timestamp": rfc3339_ago(0), "logName": "projects/p/logs/x"},
    )
    recent_df = filters.filter_by_time_window(
        logs.entry_fields(raw_df, "time_unix_nano", "resource_name"), "-1m", "now", NOW
    )
    assert column(
        filters.filter_by_scope(recent_df, "p", ["folders/1"]), "entry_id"
    ) == [2, 3]
    assert column(filters.filter_by_scope(recent_df, "p"), "entry_id") == [6]
    with pytest.raises(ValueError, match="project"):
        filters.filter_by_scope(recent_df)


def test_log_filter_requires_all_conditions_to_match(spark):
    entry = {
        "severity": "error",
        "jsonPayload": {"a.b": "x"},
        "httpRequest": {"status": "500"},
    }
    raw_df = make_raw_df(
        spark,
        "log_entries",
        entry,
        entry | {"severity": "INFO"},
        entry | {"jsonPayload": {"a": {"b": "x"}}},
    )
    log_filter = LogFilter(
        min_severity="WARNING", payload={"a.b": "x"}, status=(500, 599)
    )
    assert column(filters.filter_logs(raw_df, log_filter), "entry_id") == [1]
    with pytest.raises(ValueError, match="min_severity"):
        LogFilter(min_severity="FATAL")


def test_count_attribute_values_treats_dotted_name_as_literal_key(spark):
    logs_df = make_df(
        spark,
        "log_attributes STRING",
        [({"a.b": "x"},), ({"a.b": 5},), ({"a": {"b": "x"}},), (None,)],
    )
    assert collect_sorted_tuples(attributes.count_attribute_values(logs_df, "a.b")) == [
        (None, 2),
        ("5", 1),
        ("x", 1),
    ]
    assert collect_sorted_tuples(
        attributes.count_attribute_values(logs_df, "a.b", strings_only=True)
    ) == [(None, 3), ("x", 1)]


def test_union_telemetry_matches_external_columns_by_name(spark):
    external_df = make_df(
        spark, "extra INT, BODY STRING, severity_number BIGINT", [(1, "theirs", 18)]
    )
    logs_df = normalize_logs(
        make_raw_df(
            spark, "log_entries", {"textPayload": "ours", "severity": "CRITICAL"}
        )
    )
    union_df = union_telemetry(schemas.LOGS, [logs_df, external_df])
    assert union_df.columns == list(schemas.LOGS)
    assert collect_sorted_tuples(union_df, "severity_number", "body") == [
        (18, "theirs"),
        (21, "ours"),
    ]
