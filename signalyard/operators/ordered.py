"""Skew-tolerant deduplication, row numbering and running aggregates within groups.

A window function processes each group in a single task. These operators give the same results without that bottleneck.
An ``order`` is a sequence of column names, each optionally followed by ``DESC``; nulls sort last.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate, extend, identifier, select
from signalyard.workspace import checkpoint, checkpoint_and_count

GROUP_ROWS_SETTING = "spark.signalyard.maxGroupRows"
_DEFAULT_GROUP_ROWS = 500_000


def get_max_group_rows(rows: DataFrame) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(rows.sparkSession.conf.get(GROUP_ROWS_SETTING, str(_DEFAULT_GROUP_ROWS)))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], rank_exprs: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the row with the lowest ``rank_exprs`` for each key, plus any ``aggregates`` over that key's rows.

    This uses an aggregation, so each task shuffles only one row per key regardless of the number of duplicates.
    """
    return _pick_per_key("min_by", rows, keys, rank_exprs, aggregates)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], rank_exprs: Sequence[str], **aggregates: str
) -> DataFrame:
    """Like :func:`first_per_key`, but return the row with the highest ``rank_exprs``."""
    return _pick_per_key("max_by", rows, keys, rank_exprs, aggregates)


def _pick_per_key(
    agg_function: str,
    rows: DataFrame,
    keys: Sequence[str],
    rank_exprs: Sequence[str],
    aggregates: dict,
) -> DataFrame:
    value_cols = [
        identifier(name)
        for name in rows.columns
        if name not in keys and name not in aggregates
    ]
    row_expr = f"{agg_function}(struct({', '.join(value_cols)}), struct({', '.join(rank_exprs)}))"
    output_cols = map(identifier, dict.fromkeys([*rows.columns, *aggregates]))
    deduped_df = aggregate(rows, keys, _winner=row_expr, **aggregates)
    return deduped_df.selectExpr(
        *(
            f"_winner.{column}" if column in value_cols else column
            for column in output_cols
        )
    )


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate for :func:`with_running_aggregates`, created by :func:`sum_before`, :func:`group_sum`, etc."""

    function: str
    value: str
    whole_group: bool = False

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {'UNBOUNDED FOLLOWING' if self.whole_group else '1 PRECEDING'}"
        return f"{self.function}({self.value}) OVER ({partition} ORDER BY {_order_by(order)} {frame})"

    def combined(self, local: str, offset: str) -> str:
        """Merge a split group's partition-level ``local`` result with the ``offset`` computed across its partitions."""
        if self.whole_group:
            return f"coalesce({offset}, {local})"
        if self.function != "sum":
            return f"{'greatest' if self.function == 'max' else 'least'}({local}, {offset})"
        return f"coalesce({local} + {offset}, {local}, {offset})"


def sum_before(value: str) -> RunningAggregate:
    """Sum ``value`` over the group's preceding rows; null for the first row."""
    return RunningAggregate("sum", value)


def max_before(value: str) -> RunningAggregate:
    """Take the maximum ``value`` over the group's preceding rows; null for the first row."""
    return RunningAggregate("max", value)


def min_before(value: str) -> RunningAggregate:
    """Take the minimum ``value`` over the group's preceding rows; null for the first row."""
    return RunningAggregate("min", value)


def group_sum(value: str) -> RunningAggregate:
    """Sum ``value`` over the whole group."""
    return RunningAggregate("sum", value, whole_group=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    stored_rows: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running ``aggregates`` to each row. Ranks, lagged values, as-of joins and percentiles are built on this.

    Uses a plain window if every group fits in one task; otherwise skewed groups are split across range partitions.
    The input is checkpointed first, unless the caller has already done so and passes its row count as ``stored_rows``.
    """
    if stored_rows is None:
        rows, stored_rows = checkpoint_and_count(rows)
    max_group_rows = get_max_group_rows(rows)
    if stored_rows <= max_group_rows or (
        keys and not _has_oversized_group(rows, keys, max_group_rows)
    ):
        return _apply_window(rows, keys, order, aggregates)
    num_partitions = max(
        math.ceil(stored_rows / max_group_rows),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return _apply_range_partitioned_window(
        rows, keys, order, aggregates, num_partitions
    )


def _has_oversized_group(
    rows: DataFrame, keys: Sequence[str], max_group_rows: int
) -> bool:
    return (
        not rows.groupBy(F.xxhash64(*keys))
        .count()
        .where(f"count > {max_group_rows}")
        .isEmpty()
    )


def _apply_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return extend(
        rows, **{name: agg.over(keys, order) for name, agg in aggregates.items()}
    )


def _apply_range_partitioned_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    num_partitions: int,
) -> DataFrame:
    """Compute ``aggregates`` over equal-sized range partitions, letting a skewed group span several of them.

    Each group is aggregated within each partition, then merged with the subtotals from its other partitions.
    """
    # The tiebreaker lets rows with equal sort keys span partitions. It is stable on retry as the input is checkpointed.
    tiebreak_df = extend(rows, _tie="monotonically_increasing_id()")
    partitioned_df = tiebreak_df.repartitionByRange(
        num_partitions, *keys, *map(_sort_column, order), "_tie"
    ).drop("_tie")
    partitioned_df = checkpoint(extend(partitioned_df, _range="spark_partition_id()"))
    partition_keys = [*keys, "_range"]

    subtotals_df = aggregate(
        partitioned_df,
        partition_keys,
        **{name: f"{agg.function}({agg.value})" for name, agg in aggregates.items()},
    )
    offset_aggs = {
        f"_carried_{name}": replace(agg, value=name) for name, agg in aggregates.items()
    }
    split_groups_df = _apply_window(
        subtotals_df, keys, ["_range"], offset_aggs | {"_pieces": group_sum("1")}
    ).where("_pieces > 1")
    offsets_df = select(
        split_groups_df,
        *offset_aggs,
        **{f"_of_{name}": name for name in partition_keys},
    )

    # Only a partition's first and last groups can span partitions, so at most two rows per partition are broadcast.
    join_condition = F.expr(
        " AND ".join(f"{name} <=> _of_{name}" for name in partition_keys)
    )
    joined_df = _apply_window(partitioned_df, partition_keys, order, aggregates).join(
        F.broadcast(offsets_df), join_condition, "left"
    )
    merged_exprs = {
        name: agg.combined(name, f"_carried_{name}") for name, agg in aggregates.items()
    }
    return select(joined_df, *map(identifier, rows.columns), **merged_exprs)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    *,
    stored_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table if ``keys`` is empty."""
    counted_df = with_running_aggregates(
        rows, keys, order, stored_rows=stored_rows, **{output_col: sum_before("1")}
    )
    return extend(counted_df, **{output_col: f"coalesce({output_col}, 0) + 1"})


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add a ``previous`` struct with the preceding row's ``order`` and ``columns``. ``order`` must be ascending."""
    return with_running_aggregates(
        rows,
        keys,
        order,
        previous=max_before(f"struct({', '.join([*order, *columns])})"),
    )


def cap_rows(rows: DataFrame, order: Sequence[str], max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` rows by ``order``; 0 means unlimited. Each task keeps only its local top rows."""
    if max_rows < 0:
        raise ValueError("max_rows must be 0 (unlimited) or more")
    return rows.orderBy(*map(_sort_column, order)).limit(max_rows) if max_rows else rows


def top_rows(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the top ``count`` rows by ``order``, with a 1-based ``position`` column."""
    if count < 1:
        raise ValueError("a report needs at least one row")
    return cap_rows(rows, order, count).selectExpr(
        f"row_number() OVER (ORDER BY {_order_by(order)}) AS position", "*"
    )


def _order_by(order: Sequence[str]) -> str:
    return ", ".join(f"{term} NULLS LAST" for term in order)


def _sort_column(term: str) -> Column:
    return (
        F.desc_nulls_last(term.removesuffix(" DESC"))
        if term.endswith(" DESC")
        else F.asc_nulls_last(term)
    )
