"""Joins that Spark has no native strategy for, or that need to handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from signalyard.functions.sql import extend, select
from signalyard.functions.time import floor_div
from signalyard.instants import MINUTE
from signalyard.operators.ordered import max_before, with_running_aggregates
from signalyard.workspace import checkpoint_and_measure

# Interval joins bucket time into bins (cells). These set the maximum bins per interval and the available bin widths.
_CELLS_PER_INTERVAL = 256
_CELL_WIDTHS = tuple(15 * MINUTE * _CELLS_PER_INTERVAL**level for level in range(3))

# The planner's size estimate ignores that intervals explode into bins, so prevent a broadcast above this many bins.
_MAX_BROADCAST_CELLS = 100_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table of any size that has at most one row per join key.

    Adaptive query execution broadcasts the lookup if it is small at runtime, and otherwise splits skewed partitions.
    Skew handling applies only when both join inputs come directly from a shuffle. A lookup is usually already
    partitioned by an aggregation on the join key, so it is rebalanced first.
    """
    return df.join(lookup.hint("rebalance"), list(on), how)


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each event to the intervals with the same key that contain its ``time_col``, bounds inclusive.

    Joining on the key alone would compare every event of a hot key with all of its intervals, so a time bin is added
    to the join key. Intervals too long for narrow bins use wider ones. Each event is replicated once per bin width
    in use; there is almost always only one.
    """
    width_cases = " ".join(
        f"WHEN {end_col} div {width} - {start_col} div {width} < {_CELLS_PER_INTERVAL} THEN {width}L"
        for width in _CELL_WIDTHS[:-1]
    )
    df = extend(
        intervals.where(f"{start_col} <= {end_col}"),
        _width=f"CASE {width_cases} ELSE {_CELL_WIDTHS[-1]}L END",
    )
    bins_expr = (
        f"sequence({floor_div(start_col, '_width')}, {floor_div(end_col, '_width')})"
    )
    df, stats = checkpoint_and_measure(
        df, widths="collect_set(_width)", cells=f"sum(size({bins_expr}))"
    )
    binned_intervals = extend(df, _cell=f"explode({bins_expr})")
    if (stats.cells or 0) > _MAX_BROADCAST_CELLS:
        binned_intervals = binned_intervals.hint("merge")

    widths = ", ".join(f"{width}L" for width in stats.widths or _CELL_WIDTHS[:1])
    binned_events = extend(
        extend(events, _width=f"explode(array({widths}))"),
        _cell=floor_div(time_col, "_width"),
    )
    candidates = binned_events.join(binned_intervals, [*on, "_width", "_cell"]).drop(
        "_width", "_cell"
    )
    return candidates.where(f"{time_col} BETWEEN {start_col} AND {end_col}")


def as_of_join(
    events: DataFrame, readings: DataFrame, on: Sequence[str], tolerance: int
) -> DataFrame:
    """Add ``reading_time`` and ``reading`` from the latest ``value`` with the same key at or before each event.

    Both tables must have ``time_unix_nano``. Timestamp ties resolve to the largest value, and readings more than
    ``tolerance`` nanoseconds old are ignored. The tables are unioned and sorted by time rather than joined, so the
    cost is that of a sort regardless of how dense either table is.
    """
    valid_readings = readings.dropna(subset=list(on))
    right = select(
        valid_readings,
        *on,
        "time_unix_nano",
        _is_event="false",
        _reading="struct(time_unix_nano, value)",
    )
    combined = extend(events, _is_event="true").unionByName(
        right, allowMissingColumns=True
    )
    with_latest = with_running_aggregates(
        combined, on, ["time_unix_nano", "_is_event"], latest=max_before("_reading")
    )
    within_tolerance = (
        f"try_subtract(time_unix_nano, latest.time_unix_nano) <= {tolerance}"
    )
    return select(
        with_latest.where("_is_event"),
        *events.columns,
        reading_time=f"IF({within_tolerance}, latest.time_unix_nano, NULL)",
        reading=f"IF({within_tolerance}, latest.value, NULL)",
    )
