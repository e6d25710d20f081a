"""Skewed time slices and scheduled polling, tested against a mock service. All log entries are synthetic."""

import json
from collections import Counter

import pytest
from signalyard.instants import HOUR
from signalyard.operators import logs
from signalyard.operators.loads import read_valid_rows
from signalyard.plans.settings import NOW
from signalyard.sources.polling import DeliveredLogs
from tests.builders import rfc3339_ago, make_df, make_raw_df
from tests.compare import collect_sorted_tuples

# A low-traffic day with a one-minute burst, and more entries sharing one timestamp than fit on a page.
AGES = [
    *range(0, 86_400, 7200),
    *(40_000 + step / 10 for step in range(600)),
    *[40_030] * 50,
]
BURST_ENTRIES_BY_PARENT = {
    "projects/p": [
        {"timestamp": rfc3339_ago(age), "textPayload": str(index)}
        for index, age in enumerate(AGES)
    ]
}


def make_log_entry(body: str, hours_ago: float, with_insert_id: bool = True) -> dict:
    return {"timestamp": rfc3339_ago(hours_ago * 3600), "textPayload": body} | (
        {"insertId": body} if with_insert_id else {}
    )


def read_last_hour_logs(spark, deliveries_df):
    scan_ranges_df = make_df(
        spark, "parent STRING, since BIGINT", [("projects/p", NOW - HOUR)]
    )
    return DeliveredLogs(deliveries_df)(scan_ranges_df, NOW)[0]


def test_delivery_poll_parses_only_requested_range_on_all_cores(spark, monkeypatch):
    parser_inputs = []
    original_entry_fields = logs.entry_fields
    monkeypatch.setattr(
        logs,
        "entry_fields",
        lambda df, *fields: parser_inputs.append(df)
        or original_entry_fields(df, *fields),
    )
    deliveries_df = make_raw_df(
        spark,
        "log_entries",
        *({"timestamp": rfc3339_ago(age)} for age in range(0, 36_000, 18)),
    )
    assert read_last_hour_logs(spark, deliveries_df.coalesce(1)).count() == 201
    rows_per_partition = Counter(
        collect_sorted_tuples(parser_inputs[0], "spark_partition_id()")
    )
    assert (
        rows_per_partition.total() == 201
        and len(rows_per_partition) == spark.sparkContext.defaultParallelism
    )


def test_delivery_poll_filters_by_event_time_regardless_of_format(spark):
    recent_entry = {"timestamp": rfc3339_ago(60)}
    old_entry = {"timestamp": rfc3339_ago(7200)}
    included_entries = [
        *({"timestamp": rfc3339_ago(age)} for age in (0, 3600)),
        *(
            {"timestamp": timestamp}
            for timestamp in ("2024-01-31T05:00:00.5+05:30", "2024-01-30 23:30:00")
        ),
        {"jsonPayload": old_entry} | recent_entry,
        {"textPayload": '"timestamp":"'} | recent_entry,
        json.dumps(recent_entry, separators=(",", "\r\n\t: ")),
        json.dumps(recent_entry).replace("t", r"\u0074"),
        json.dumps(recent_entry).replace("-", r"\u002D"),
    ]
    excluded_entries = [
        *(
            {"timestamp": timestamp}
            for timestamp in (
                rfc3339_ago(-0.001),
                rfc3339_ago(3600.001),
                "",
                "soon",
                5,
                None,
            )
        ),
        {"jsonPayload": recent_entry} | old_entry,
        {"jsonPayload": recent_entry},
        json.dumps(recent_entry)[:-1],
        None,
    ]
    fetched_df = read_last_hour_logs(
        spark, make_raw_df(spark, "log_entries", *included_entries, *excluded_entries)
    )
    assert collect_sorted_tuples(fetched_df, "entry_id") == [
        (index + 1,) for index in range(len(included_entries))
    ]
