"""Batch outgoing rows into write requests.

Rows are hash-partitioned by ``lane``. Lanes are sent in parallel, and requests within a lane are sent sequentially.
The number of lanes scales with the row count, so each lane stays small enough for one task.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate, extend, quote, select
from signalyard.operators.joins import lookup_join
from signalyard.operators.ordered import with_row_number
from signalyard.sinks.log_entries import ENTRY_JSON
from signalyard.sinks.points import EXPORT_SERIES_KEY, SERIES_JSON
from signalyard.workspace import checkpoint_and_count

# Per-request limits on log entries, their estimated size in bytes, and time series.
MAX_ENTRIES = 1000
MAX_ESTIMATED_BYTES = 8 * 1024 * 1024
MAX_SERIES = 200

# Columns added by batching.
BATCH_POSITION_COLUMNS = ("lane", "request_no", "slot", "series_seq")

# Small exports use up to one lane per core, capped at this limit; large exports use one per _ROWS_PER_LANE rows.
_MAX_SMALL_EXPORT_LANES = 256
_ROWS_PER_LANE = 1_000_000


def compute_lane_count(df: DataFrame, size: int) -> int:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(cores, _MAX_SMALL_EXPORT_LANES, size // MAX_ENTRIES),
        math.ceil(size / _ROWS_PER_LANE),
    )


def checkpoint_with_row_ids(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint and count the export rows so that validation, batching and sending all see the same data.

    Adds a unique ``_row`` ID so identical rows can go to different lanes. Checkpointing keeps it stable across retries.
    """
    return checkpoint_and_count(extend(df, _row="monotonically_increasing_id()"))


def batch_logs(
    entries: DataFrame,
    size: int,
    order: Sequence[str] = (),
    max_entries: int = MAX_ENTRIES,
    max_bytes: int = MAX_ESTIMATED_BYTES,
) -> DataFrame:
    """Add ``lane``, ``request_no`` and ``slot`` (position in the request) to ``size`` checkpointed log rows.

    Each lane is sorted by ``order`` and batched greedily: a new request starts when the next row would exceed either
    limit, and an oversized row gets its own request. A window frame cannot express a running total that resets, so
    this step uses a Python UDF, which receives only the size estimates.
    """
    num_lanes = compute_lane_count(entries, size)
    with_lanes = extend(entries, lane=f"CAST(pmod(xxhash64(_row), {num_lanes}) AS INT)")
    sorted_entries = (
        with_lanes.repartitionById(num_lanes, "lane")
        .sortWithinPartitions(*order, "_row")
        .drop("_row")
    )

    @F.arrow_udf("request_no BIGINT, slot BIGINT")
    def assign_requests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        request_no, entry_count, request_bytes = 1, 0, 0
        for size_estimates in batches:
            request_numbers, slots = [], []
            for entry_bytes in size_estimates.to_numpy().tolist():
                if entry_count == max_entries or (
                    entry_count and request_bytes + entry_bytes > max_bytes
                ):
                    request_no = request_no + 1
                    entry_count = 0
                    request_bytes = 0
                request_numbers.append(request_no)
                slots.append(entry_count)
                entry_count = entry_count + 1
                request_bytes = request_bytes + entry_bytes
            yield pa.StructArray.from_arrays(
                [request_numbers, slots], ["request_no", "slot"]
            )

    # The UDF depends on preceding rows, so Spark must not push a filter below it or eliminate the sort.
    batched = sorted_entries.withColumn(
        "_place", assign_requests.asNondeterministic()("estimated_bytes")
    )
    return batched.selectExpr("* EXCEPT (_place)", "_place.*")


def batch_metrics(
    points: DataFrame,
    size: int,
    tiebreak: Sequence[str] = (),
    max_series: int = MAX_SERIES,
) -> DataFrame:
    """Add ``series_seq``, ``lane``, ``request_no`` and the request ``slot`` to ``size`` checkpointed points.

    A series may appear only once per request, and its points must arrive in time order. Each lane's series are ranked
    by point count and split into groups of ``max_series``; a group's k-th request holds the k-th point of each series.
    Series in a group have similar lengths, so requests stay full: n points with a longest series of m need at most
    ``m + n / max_series`` requests. Groups are computed on one row per series rather than on individual points.
    """
    series_key = ", ".join(EXPORT_SERIES_KEY)
    lane_expr = (
        f"CAST(pmod(xxhash64({series_key}), {compute_lane_count(points, size)}) AS INT)"
    )
    series = extend(
        aggregate(points, EXPORT_SERIES_KEY, length="count(*)"), lane=lane_expr
    )
    window_spec = f"PARTITION BY lane ORDER BY length DESC, {series_key}"
    with_slots = extend(
        series, slot=f"(row_number() OVER ({window_spec}) - 1) % {max_series}L"
    )
    # A group needs one request per point of its first (longest) series, offset by the requests of preceding groups.
    group_lengths = (
        f"(IF(slot = 0, length, NULL)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    )
    offsets = select(
        with_slots,
        *EXPORT_SERIES_KEY,
        "lane",
        "slot",
        _before=f"sum{group_lengths} - min{group_lengths}",
    )

    order = ["time_unix_nano", *tiebreak, "_row"]
    numbered = with_row_number(
        points, EXPORT_SERIES_KEY, order, "series_seq", stored_rows=size
    )
    joined = lookup_join(numbered, offsets, EXPORT_SERIES_KEY, "inner")
    return extend(joined, request_no="_before + series_seq").drop("_before", "_row")


def build_request_bodies(batched: DataFrame, kind: str) -> DataFrame:
    """Return ``lane``, ``request_no`` and the JSON ``body`` of each request; ``kind`` is ``entries`` or ``timeSeries``.

    Log requests disable partial success so that a receipt's status holds for every entry in the request. Each
    aggregation group contains the rows of a single request.
    """
    item, suffix = (
        (ENTRY_JSON, '],"partialSuccess":false}')
        if kind == "entries"
        else (SERIES_JSON, "]}")
    )
    items = "array_join(sort_array(collect_list(struct(slot, item))).item, ',')"
    body = f"""concat('{{"{kind}":[', {items}, {quote(suffix)})"""
    return aggregate(
        select(batched, "lane", "request_no", "slot", item=item),
        ["lane", "request_no"],
        body=body,
    )
