"""Some JSON encoders write quotes as Unicode escapes. Test that every mapping decodes them, using synthetic records."""

import json

from signalyard import (
    Connection,
    FolderTransport,
    normalize_alerts,
    normalize_logs,
    normalize_policies,
)
from signalyard.sinks.export import send_logs
from signalyard.sinks.points import prepare_points
from tests.builders import make_df, make_raw_df
from tests.compare import column, collect_sorted_tuples

QUOTE, PLAIN = "\\u0022", 'order "42" failed'
ENCODED = PLAIN.replace('"', QUOTE)
NESTED = f'{{"n":{{"q":"{ENCODED}"}}}}'


def test_decodes_escaped_quotes_in_log_bodies_and_attributes(spark):
    entries_df = make_raw_df(
        spark,
        "log_entries",
        f'{{"textPayload":"{ENCODED}"}}',
        f'{{"jsonPayload":{NESTED}}}',
    )
    compact_json = r'{"n":{"q":"order \"42\" failed"}}'
    assert collect_sorted_tuples(
        normalize_logs(entries_df), "body", "log_attributes"
    ) == [(PLAIN, None), (compact_json, compact_json)]


def test_exported_request_body_is_valid_json(spark, tmp_path):
    outbox = FolderTransport(spark, str(tmp_path / "outbox"))
    send_logs(
        make_df(spark, "log_attributes STRING", [(NESTED,)]),
        "sink",
        Connection(outbox),
        str(tmp_path / "export"),
    )
    ((body,),) = collect_sorted_tuples(outbox.requests(spark), "body")
    assert json.loads(body)["entries"][0]["jsonPayload"] == {"n": {"q": PLAIN}}


def test_differently_escaped_labels_map_to_same_series(spark):
    rows = [("m", 1.0, 5, f'{{"k":"x{quote} y"}}') for quote in (QUOTE, r"\"")]
    metrics_df = make_df(
        spark, "name STRING, value DOUBLE, timestamp BIGINT, attributes STRING", rows
    )
    points_df = prepare_points(metrics_df, "sink")
    assert (
        collect_sorted_tuples(points_df, "metric_labels") == [(r'{"k":"x\" y"}',)] * 2
    )


def test_decodes_escaped_quotes_in_incidents_and_policies(spark):
    incidents_df = normalize_alerts(
        make_raw_df(spark, "alert_records", f'{{"summaryText":"{ENCODED}"}}')
    )
    policies_df = normalize_policies(
        make_raw_df(spark, "policy_records", f'{{"displayName":"{ENCODED}"}}')
    )
    assert (
        collect_sorted_tuples(incidents_df, "summary")
        == collect_sorted_tuples(policies_df, "display_name")
        == [(PLAIN,)]
    )
