"""Approximate request statistics computed with mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate, extend, select
from signalyard.functions.time import floor_div
from signalyard.instants import DAY
from signalyard.operators.logs import entry_fields, prefilter_by_member

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_FAN_IN = 256


def _parse_requests_with_fields(raw_df: DataFrame, *fields: str) -> DataFrame:
    return entry_fields(prefilter_by_member(raw_df, "httpRequest"), *fields).dropna(
        subset=fields
    )


def estimate_latency_quantiles(
    raw_df: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate latency percentiles per parent and fleet-wide (null parent), within ``rank_error`` of the true rank."""
    latencies = _parse_requests_with_fields(raw_df, "http_request_server_duration")
    estimates = F.percentile_approx(
        "http_request_server_duration",
        [p / 100 for p in percentiles],
        math.ceil(1 / rank_error),
    )
    summary = latencies.rollup("parent").agg(
        F.count("*").alias("requests"), estimates.alias("estimates")
    )
    return select(
        summary,
        "parent",
        "requests",
        **{f"p{p}_seconds": f"estimates[{i}]" for i, p in enumerate(percentiles)},
    )


def build_daily_caller_sketches(raw_df: DataFrame) -> DataFrame:
    """Count ``requests`` and build a HyperLogLog ``sketch`` of caller addresses per parent and UTC ``day``."""
    requests = _parse_requests_with_fields(
        raw_df, "time_unix_nano", "network_peer_address"
    )
    with_day = extend(
        requests,
        day=f"date_from_unix_date(CAST({floor_div('time_unix_nano', DAY)} AS INT))",
    )
    return aggregate(
        with_day,
        ["parent", "day"],
        requests="count(*)",
        sketch="hll_sketch_agg(network_peer_address, 14)",
    )


def estimate_distinct_callers(
    sketches: DataFrame, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Estimate each parent's distinct callers per day and over the whole range (null day).

    The standard error is under 1%.
    """
    in_range = sketches.where(
        F.col("day").between(first_day or F.col("day"), last_day or F.col("day"))
    )
    return in_range.groupingSets([["parent", "day"], ["parent"]], "parent", "day").agg(
        F.sum("requests").alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("callers"),
    )


def find_frequent_urls(raw_df: DataFrame, share: float = 0.001) -> DataFrame:
    """Find frequent URLs with an approximate top-k sketch instead of counting every URL.

    Returns every URL with at least ``share`` of all requests and none with less than half of that. A count may be
    overestimated by up to a quarter of ``share`` times the total.
    """
    if not 1e-4 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    capacity = math.ceil(16 / share)
    k = math.ceil(2 / share)
    urls = _parse_requests_with_fields(raw_df, "url_full")
    # Spark cannot combine an empty set of sketches, so group by a constant key: empty input then yields no groups.
    bucketed = extend(
        urls, fleet="true", part=f"spark_partition_id() % {_MERGE_FAN_IN}"
    )
    sketch = f"approx_top_k_accumulate(url_full, {capacity})"
    combined = f"approx_top_k_combine(sketch, {capacity})"
    partial_sketches = aggregate(
        bucketed, ["fleet", "part"], requests="count(*)", sketch=sketch
    )
    merged = aggregate(
        partial_sketches, ["fleet"], total_requests="sum(requests)", sketch=combined
    )
    top_urls = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {k})) AS (url, requests)",
        "total_requests",
    )
    return top_urls.where(f"requests >= total_requests * {share:.10f}")
