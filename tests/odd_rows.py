"""Synthetic edge-case data for the tests: wrong types, malformed text, boundary values, ties and skewed keys."""

import json
import random

from signalyard.instants import HOUR, MINUTE, SECOND
from signalyard.plans.settings import CPU_METRIC, DISK_METRIC, NOW, REQUEST_METRIC
from tests.builders import rfc3339_ago, datetime_ago, make_series

INVALID_JSON_RECORDS = [
    None,
    "",
    " ",
    "[]",
    "null",
    "7",
    '{"a":1',
    "{} {}",
    '{},"a":1',
    "{'a':1}",
    '{"a":01}',
]
WRONG_TYPES = [None, 7, 2.5, True, [], ["x"], {}, {"a": "b"}, ""]
TEXTS = [
    "plain",
    'quo"te" ',
    "back\\slash\\",
    "tab\tline\nfeed",
    "ÄÖ ıſ K",
    "😀 港",
    " ",
    "5",
    "true",
    "{}",
    "${x}",
]

RESOURCES = [
    {"type": "vm", "labels": {"zone": "a", "instance_id": "1"}},
    {"type": "vm", "labels": {"instance_id": "1", "cores": 4, "zone": "a"}},
    {
        "type": "vm",
        "labels": {
            "instance_id": "2",
            "podName": "x",
            "pod_name": "y",
            "job": "nightly",
        },
    },
    {
        "type": "run",
        "labels": {"service_name": "", "namespace_id": "n", "Größe.Max_Ä": "😀"},
    },
    {"type": "", "labels": {"zone": "a"}},
    {"type": "bare"},
]

TIMESTAMPS = [
    *(
        rfc3339_ago(seconds)
        for seconds in (
            0,
            1e-9,
            -1e-9,
            300,
            300.000001,
            600,
            900,
            901,
            3600,
            3600.5,
            7200,
            86_400,
            90_000,
        )
    ),
    *(
        "2024-01-30T18:30:00.5-05:00",
        "2024-01-31 05:15:00+05:30",
        "2024-01-30T23:59:59.999999999",
    ),
    *(
        "2024-01-29T03:00:00.25Z",
        "2024-01-30T21:00:00.749999999Z",
        "2024-01-30T21:00:00.75Z",
    ),
    *(
        "1969-12-31T23:59:59.999999999Z",
        "1969-12-31T23:55:00Z",
        "1700-01-01T00:00:00Z",
        "2200-01-01T00:00:00Z",
    ),
    *(
        "2262-04-12T00:00:00Z",
        "2024-02-30T00:00:00Z",
        "2024-01-30T24:00:00Z",
        "yesterday",
        "2024",
    ),
]


def _corrupt_record(
    record: dict, draw: random.Random, corruption_rate: float = 0.06
) -> dict:
    """Return a copy of the record with random fields, at any depth, dropped or given a wrong type."""

    def corrupt_value(value):
        if draw.random() < corruption_rate:
            return draw.choice(WRONG_TYPES)
        return _corrupt_record(value, draw) if isinstance(value, dict) else value

    return {
        name: corrupt_value(value)
        for name, value in record.items()
        if draw.random() >= corruption_rate
    }


def _random_log_entry(draw: random.Random) -> dict:
    choice = draw.choice
    payloads = [
        {"textPayload": choice([*TEXTS, "", "lost 17 of job7a\nat line 3"])},
        {
            "jsonPayload": {
                choice(["message", "msg", "other"]): choice([*TEXTS, ""]),
                "tenant": "amber",
                "nothing": None,
            }
        },
        {
            "jsonPayload": {
                "z": {"b": [1, 0.5, choice(TEXTS)], "a": {}},
                choice(["service", "service.name"]): choice(TEXTS),
            }
        },
        {
            "jsonPayload": {
                "log.record.uid": "own",
                "http.request.method": choice(["PATCH", 5]),
                "gcp.label.team": "",
            }
        },
        {"jsonPayload": {}},
        {"protoPayload": {"z": choice(TEXTS), "a": [True, None, -3]}},
    ]
    request = {
        "requestMethod": choice(["GET", "get", ""]),
        "requestUrl": choice(["/a", "/b?c=d"]),
        "remoteIp": choice(["192.0.2.1", "192.0.2.2"]),
        "status": choice(
            [200, 500, "503", "+599", 600, 502.9, " 500", "5e2", "9223372036854775808"]
        ),
        "responseSize": choice(["-7", "9223372036854775807", 12, "1kb"]),
        "latency": choice(["0.25s", "1s", "0.000001s", "3.5s", "0.25", "5ms", "s"]),
        "protocol": choice(["HTTP/1.1", "H2", "HTTP/", "/2", "A/b/C", "İ/1"]),
        "cacheHit": choice([True, False, "true"]),
    }
    entry = {
        "insertId": choice(["a", "b", ""]),
        "timestamp": choice(TIMESTAMPS),
        "receiveTimestamp": choice(TIMESTAMPS),
        "severity": choice(
            [
                "ERROR",
                "ERROR",
                "CRITICAL",
                "warning",
                "INFO",
                "NOTICE",
                " ERROR",
                "FATAL",
                "warnıng",
            ]
        ),
        "logName": choice(
            [
                *(
                    "projects/harbor-prod/logs/stdout",
                    "folders/4400170001/logs/a%2Fb/logs/c",
                    "projects/p/logs/",
                ),
                *(
                    "projects//logs/x",
                    "billingAccounts/a/b/logs/bad id",
                    "organizations/logs/logs/x",
                    "other/p/logs/x",
                ),
            ]
        ),
        "trace": choice(
            [
                "projects/p/traces/t1",
                "t1",
                "t2",
                "x/y",
                "projects/p/traces/",
                "a/traces/b/traces/c",
                "",
            ]
        ),
        "spanId": choice(["s1", "s2", ""]),
        "traceSampled": choice([True, False]),
        "resource": choice(RESOURCES),
        "labels": choice(
            [
                {},
                {"service": "api", "team": "x"},
                {"buildId": "1", "build_id": "2", "MyURL": 'q"', "n": 1},
            ]
        ),
        **choice(payloads),
        **choice([{}, {"httpRequest": request}]),
        **choice(
            [
                {},
                {
                    "sourceLocation": {
                        "file": "a.py",
                        "function": "",
                        "line": choice(["12", 13, "top"]),
                    }
                },
            ]
        ),
        **choice(
            [
                {},
                {
                    "operation": {
                        "id": choice(["o1", "o2"]),
                        "producer": "x",
                        choice(["first", "last"]): True,
                    }
                },
            ]
        ),
    }
    return _corrupt_record(entry, draw)


def _random_metric_series(draw: random.Random) -> dict:
    choice = draw.choice
    name, kind = choice(
        [
            (CPU_METRIC, "GAUGE"),
            (DISK_METRIC, "GAUGE"),
            (REQUEST_METRIC, choice(["DELTA", "CUMULATIVE"])),
        ]
    )
    min_age = choice([-300, 0, 900, 3600, 84_000, 88_200])
    step = choice([300, 300, 900, 1200])
    values = [0.85, 0.9, 0.95, 0.81, 0.8, 0.1, 7, 40, "NaN", "-Infinity", "2.5"]
    points = [
        (
            min_age + step * i,
            choice(values),
            *choice([(), (200_000,), (200_000,), (150_000,)]),
        )
        for i in range(choice([0, 3, 14]))
    ]
    labels = choice(
        [
            {"response_class": "5xx", "service.name": "api"},
            {"service.name": "api", "response_class": "5xx", "n": 1},
            {},
        ]
    )
    record = make_series(
        name,
        *points,
        *points[:1],
        kind=kind,
        labels=labels,
        resource=choice(RESOURCES[:2] * 3 + RESOURCES),
    )
    if draw.random() < 0.1:
        base_point = {"interval": {"endTime": rfc3339_ago(0)}}
        malformed_points = [
            base_point | {"value": {"int64Value": 7}},
            base_point | {"value": {"int64Value": "7x", "doubleValue": 1}},
            5,
            None,
            [],
        ]
        record["points"].append(
            choice(
                [
                    *malformed_points,
                    {
                        "interval": {"endTime": rfc3339_ago(0), "startTime": ""},
                        "value": {"doubleValue": 1},
                    },
                ]
            )
        )
    return _corrupt_record(record, draw, 0.02)


def _random_incident(draw: random.Random) -> dict:
    choice = draw.choice
    incident = {
        "name": choice(
            [
                f"projects/p/alerts/{draw.randrange(40)}",
                f"bare{draw.randrange(5)}",
                "ends/",
                "",
            ]
        ),
        "state": choice(["OPEN", "open", "CLOSED", " OPEN"]),
        choice(["openTime", "open_time"]): choice(TIMESTAMPS),
        choice(["closeTime", "close_time", "other"]): choice(TIMESTAMPS),
        choice(["summaryText", "summary_text"]): choice(TEXTS),
        "policy": {
            "name": choice(["p1", "p1", "p1", "p2", "unknown", ""]),
            "displayName": 7,
            "display_name": choice(TEXTS),
        },
        "resource": choice(RESOURCES),
        "metadata": {
            choice(["userLabels", "user_labels"]): {
                "service": "api",
                "z": [1],
                "a": choice(TEXTS),
            },
            "systemLabels": {},
        },
        "metric": {"type": "m", "labels": {"b": "1", "a": "2"}},
        "log": {"extracted_labels": {"k": False}},
    }
    return _corrupt_record(incident, draw)


def _random_policy(draw: random.Random) -> dict:
    choice = draw.choice
    policy = {
        "name": choice(["p1", "p1", "p2", "p3", ""]),
        choice(["displayName", "display_name"]): "CPU",
        "enabled": choice([True, True, True, False]),
        "conditions": choice([[{}, 1], [{}, None], []]),
        choice(["notificationChannels", "notification_channels"]): choice(
            [["a", "b"], ["a", 3, None, "b"], ["b", "a"]]
        ),
        "userLabels": choice([{}, {"z": "1", "a": choice(TEXTS)}]),
        "documentation": {"content": choice(TEXTS)},
        choice(["creationRecord", "creation_record"]): {
            choice(["mutateTime", "mutate_time"]): choice(TIMESTAMPS)
        },
        "mutationRecord": {"mutateTime": choice(TIMESTAMPS)},
    }
    return _corrupt_record(policy, draw, 0.03)


def pages(draw: random.Random, num_scans: int = 80) -> list[dict]:
    """Generate paginated API scans, mostly valid but some with dangling or repeated page tokens or failed attempts."""
    factories = {
        "entries": _random_log_entry,
        "timeSeries": _random_metric_series,
        "alerts": _random_incident,
        "alertPolicies": _random_policy,
    }
    rows = []
    for scan_id in range(num_scans):
        kind, num_pages = list(factories)[scan_id % 4], draw.choice([1, 2, 3, 9])
        tokens = [
            None,
            *(f"t{i}" for i in range(1, num_pages)),
            draw.choice([None, None, "", "t1", "lost", 5]),
        ]
        for token, next_token in zip(tokens, tokens[1:], strict=False):
            items = [
                factories[kind](draw) if draw.random() < 0.95 else "stray"
                for _ in range(draw.randrange(5))
            ]
            body = {
                draw.choice(["nextPageToken"] * 9 + ["next_page_token"]): next_token
            }
            body |= draw.choice(
                [{kind: items}] * 18 + [{}, {kind: draw.choice([None, "text", {}])}]
            )
            failures = draw.choice(
                [[]] * 20
                + [
                    [503],
                    [401],
                    [None, 429],
                    [500] * 4 + [401],
                    [500] * 5,
                    [401, 401],
                    [403],
                ]
            )
            for status in [*failures, 200, *draw.choice([[]] * 9 + [[200]])]:
                text = (
                    draw.choice(INVALID_JSON_RECORDS)
                    if draw.random() < 0.02
                    else json.dumps(body)
                )
                rows.append(
                    {
                        "scan_id": scan_id,
                        "kind": kind,
                        "page_token": token,
                        "status": status,
                        "body": text,
                    }
                )
    all_timestamps_page = {
        "entries": [{"severity": "ERROR", "timestamp": time} for time in TIMESTAMPS]
    }
    return [
        *rows,
        {"scan_id": num_scans, "page_token": "stray", "status": 200, "body": "{}"},
        {"scan_id": num_scans + 1, "status": 503},
        {"scan_id": num_scans + 2, "status": 200, "body": all_timestamps_page},
    ]


_RESOURCE_ATTRIBUTES = [
    *(None, None, "", {}),
    {
        "gcp.resource_type": "vm",
        "gcp.label.project_id": "other",
        "gcp.label.Zone": "a",
        "cloud.resource_id": "a/b%2Fc",
    },
    {
        "gcp.resource_type": "",
        "gcp.label.": "x",
        "gcp.label.n": 1,
        "gcp.label.service.name": "r",
        "cloud.resource_id": 5,
    },
    {"gcp.label.service_name": 'from "resource"', "gcp.label.empty": ""},
]


def _random_flat_log(draw: random.Random) -> dict:
    choice = draw.choice
    attributes = [
        *(
            None,
            "",
            {},
            {"log.record.uid": choice(["u1", "", 5])},
            {"gcp.label.service_name": "x", "gcp.label.b": choice(TEXTS)},
        ),
        {
            "message": "own",
            "service": 5,
            "z": {"b": [1, None], "a": choice(TEXTS)},
            "": "",
        },
    ]
    return {
        "time_unix_nano": choice(
            [None, NOW, NOW - 1, -1, 0, 123_456_789, 2**63 - 1, -(2**63)]
        ),
        "observed_time_unix_nano": choice([None, NOW - SECOND]),
        "trace_id": choice([None, "", "t1", "a/b"]),
        "span_id": choice([None, "", "s1"]),
        "service_name": choice([None, "", "api"]),
        "service_namespace": choice([None, "edge"]),
        "severity_number": choice(
            [None, -1, 0, 1, 8, 9, 10, 13, 17, 20, 21, 22, 23, 24, 25]
        ),
        "severity_text": choice(
            [
                None,
                "",
                "\twarn\n",
                "Notice",
                "panic",
                "trace",
                "fatal",
                "default",
                "loud",
                "ınfo",
            ]
        ),
        "body": choice([None, "", *TEXTS]),
        "resource_attributes": choice(
            _RESOURCE_ATTRIBUTES * 3 + [choice(INVALID_JSON_RECORDS)]
        ),
        "log_attributes": choice(attributes * 3 + [choice(INVALID_JSON_RECORDS)]),
        "flags": choice([None, 0, 1, 2, -1]),
        "log_name": choice(
            [None] * 8
            + ["", "projects/central-sink/logs/any thing", "projects/other/logs/x"]
        ),
        "log_id": choice(
            [None] * 8 + ["", "a/b", "a b", "a%2", "x" * 511, "x" * 512, "ok\n"]
        ),
        "resource_type": choice([None, "", "given"]),
        "insert_id": choice([None, None, "", "i1"]),
        "trace_sampled": choice([None, None, True, False]),
    }


def _random_flat_point(draw: random.Random) -> dict:
    choice = draw.choice
    attributes = [
        *(
            None,
            "",
            {"b": "1", "a": "2"},
            {"a": "2", "B": "1"},
            {"gcp.label.A": "", "a": "2", "A": "3"},
        ),
        {
            "service.name": "own",
            "n": 3,
            "o": {"z": [None], "a": choice(TEXTS)},
            "nothing": None,
        },
    ]
    invalid_keys = [
        {"9lives": ""},
        {"http-method": "x"},
        {"": "x"},
        {"k" * 101: "x"},
        {"K": "x"},
    ]
    invalid_names = [None, " ", "a//b", "_a", "a!", "x" * 179, "é"]
    time = choice(
        [
            NOW,
            NOW + 4 * SECOND,
            NOW + 9 * SECOND,
            NOW - 25 * HOUR,
            NOW - 25 * HOUR - 1,
            NOW + 5 * MINUTE + 1,
            -1,
        ]
    )
    return {
        "time_unix_nano": choice([time] * 15 + [None]),
        "start_time_unix_nano": choice(
            [None, time, time - 1, time - HOUR] * 3 + [time + 1]
        ),
        "name": choice(
            ["m"] * 12
            + [
                " m\t",
                "x" * 178,
                "w.googleapis.com/a",
                "w.googleapis.com",
                choice(invalid_names),
            ]
        ),
        "description": choice([None, "", *TEXTS]),
        "unit": choice([None, "", "By"]),
        "metric_kind": choice(
            [None, None, " ", "gauge", "GAUGE", " delta\n", "CUMULATIVE"] * 3
            + ["HISTOGRAM"]
        ),
        "int_value": choice([None, 7, 2**63 - 1]),
        "double_value": choice(
            [None, 0.1, 1e-7, 3e21, 2.0] * 3 + [float("nan"), float("inf")]
        ),
        "service_name": choice([None, None, "", "api"]),
        "resource_type": choice([None, None, None, "", "given"]),
        "resource_attributes": choice(
            [None] * 14 + _RESOURCE_ATTRIBUTES + [choice(INVALID_JSON_RECORDS)]
        ),
        "metric_attributes": choice(
            attributes * 4 + [choice(invalid_keys), choice(INVALID_JSON_RECORDS)]
        ),
    }


def _random_legacy_log(draw: random.Random) -> dict:
    choice = draw.choice
    return {
        "timestamp": choice([None, 1500, -1, NOW // 10**6, NOW]),
        "service": choice([None, "", "api"]),
        "severity": choice([None, "warn"]),
        "status": "error",
        "message": choice([None, "", "hello"]),
    }


def _random_legacy_point(draw: random.Random) -> dict:
    choice = draw.choice
    return {
        "metric": choice([None, "m", "m", "m"]),
        "metric_type": "gauge",
        "metrickind": choice([None, "cumulative"]),
        "value": choice([None, 7, 2**53 + 1, 7]),
        "start_time": choice([None, 1500, NOW]),
        "end_time": choice(
            [None, datetime_ago(0), datetime_ago(0.000001), datetime_ago(-(10**10))]
        ),
        "attributes": choice([None, {"Host": "h"}]),
    }


def generate_tables() -> dict[str, list[dict]]:
    draw = random.Random(7)

    def generate_records(
        json_column: str, factory, count: int, ingest_time_column: str
    ) -> list[dict]:
        json_records = [
            json.dumps(factory(draw), ensure_ascii=i % 2 == 0, indent=i % 3 or None)
            for i in range(count)
        ]
        return [
            {
                json_column: text,
                ingest_time_column: datetime_ago(draw.randrange(12) * 300),
            }
            for text in [*json_records, *json_records[:20], "{}", *INVALID_JSON_RECORDS]
        ]

    flat_logs = [_random_flat_log(draw) | {"row_id": row_id} for row_id in range(300)]
    return {
        "log_entries": generate_records("entry", _random_log_entry, 600, "landed_at"),
        "metric_series": generate_records(
            "series", _random_metric_series, 300, "fetched_at"
        ),
        "alert_records": generate_records("alert", _random_incident, 120, "polled_at"),
        "policy_records": generate_records("policy", _random_policy, 60, "polled_at"),
        "api_pages": pages(draw),
        "otlp_logs": flat_logs + flat_logs[:10] * 10,
        "otlp_metrics": [_random_flat_point(draw) for _ in range(500)],
        "legacy_logs": [_random_legacy_log(draw) for _ in range(100)],
        "legacy_metrics": [_random_legacy_point(draw) for _ in range(100)],
    }
