import random

import pytest

from signalyard.functions.sql import select
from signalyard.functions.time import floor_div, format_nanos, parse_nanos, period_end
from signalyard.instants import (
    DAY,
    MINUTE,
    SECOND,
    format_instant,
    parse_instant,
    resolve_bound,
    resolve_interval,
)
from tests.builders import make_df
from tests.compare import column, collect_dicts

EPOCH_NANOS_BY_TIMESTAMP = {
    "1970-01-01T00:00:00Z": 0,
    "1970-01-01 00:00:01.5": 1_500_000_000,
    "1970-01-01T05:30:00+05:30": 0,
    "1969-12-31T01:00:00-23:00": 0,
    "1969-12-31T23:59:59.999999999Z": -1,
    "2026-07-09T10:30:45.123456789Z": 1_783_593_045_123_456_789,
    "2262-04-11T23:47:16.854775807Z": 2**63 - 1,
    "1677-09-21T00:12:43.145224192Z": -(2**63),
    "2262-04-11T23:47:16.854775808Z": None,
    "2023-02-29T00:00:00Z": None,
    "2024-01-01T00:00:60Z": None,
    "2024-01-01T00:00:00.1234567890Z": None,
    "2024-01-01T00:00:00Z\n": None,
    "2024-01-01": None,
    "yesterday": None,
    "": None,
}


def test_timestamps_parse_to_exact_nanos_or_null(spark):
    df = make_df(
        spark, "id INT, text STRING", list(enumerate(EPOCH_NANOS_BY_TIMESTAMP))
    )
    assert column(select(df, "id", nanos=parse_nanos("text")), "nanos") == list(
        EPOCH_NANOS_BY_TIMESTAMP.values()
    )
    assert [parse_instant(text) for text in EPOCH_NANOS_BY_TIMESTAMP] == list(
        EPOCH_NANOS_BY_TIMESTAMP.values()
    )


def test_formatting_and_bucketing_across_int64_range(spark):
    rng = random.Random(2)
    instants = [
        0,
        -1,
        1,
        -MINUTE,
        MINUTE,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63 - DAY) for _ in range(500)),
    ]
    result_df = select(
        select(
            make_df(spark, "nanos BIGINT", [(nanos,) for nanos in instants]),
            "nanos",
            text=format_nanos("nanos"),
        ),
        "*",
        back=parse_nanos("text"),
        second=floor_div("nanos", SECOND),
        end=period_end("nanos", MINUTE),
    )
    for row in collect_dicts(result_df):
        nanos = row["nanos"]
        assert tuple(row.values()) == (
            nanos,
            format_instant(nanos),
            nanos,
            nanos // SECOND,
            -(-nanos // MINUTE) * MINUTE,
        )


def test_resolve_bound_accepts_now_offsets_and_timestamps():
    bounds = {
        " NOW ": DAY,
        "-15m": DAY - 15 * MINUTE,
        "-1d": 0,
        "-0s": DAY,
        "1970-01-01T00:00:01Z": SECOND,
        "": None,
    }
    assert {
        bound: resolve_bound("start_time", bound, DAY) for bound in bounds
    } == bounds


@pytest.mark.parametrize("bound", ["-15x", "yesterday", "-m", "15m", "--1h"])
def test_resolve_bound_rejects_invalid_formats(bound):
    with pytest.raises(ValueError, match="start_time"):
        resolve_bound("start_time", bound, 0)


def test_resolve_interval_requires_start_before_end():
    with pytest.raises(ValueError, match="before"):
        resolve_interval("now", "now", 0)
