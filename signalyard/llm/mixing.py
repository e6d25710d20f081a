"""Mix data sources to target weights by upsampling or downsampling their documents.

Only the per-source aggregates are sorted. Sizes are aggregated map-side and copy counts are computed per row, so a
source that dominates the corpus does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import extend
from signalyard.llm.frames import (
    WORD_PATTERN,
    join_lookup,
    materialize_for_join,
    deterministic_uniform,
    text_or_empty,
)
from signalyard.operators.ordered import (
    RunningAggregate,
    group_sum,
    sum_before,
    with_row_number,
    with_running_aggregates,
)


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    *,
    size: Column | None = None,
    budget: float = 1.0,
    max_repeats: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` to documents with a ``source`` column.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed to the other sources by weight. The sampling
    ``rate`` is the target divided by the source size. Each document gets ``floor(rate)`` copies, plus one with
    probability equal to the fractional part. Sampling uses a hash of ``seed``, id and text, so it is deterministic and
    duplicate rows get the same count.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where duplicate sources are summed and missing ones
    get weight 0, or a list assigned cyclically to the sources in code point order. Null is treated as a separate
    source and sorts last. ``size`` is a document's token count and defaults to its word count; null is treated as 0.
    A source with no tokens gets no copies. Texts are never truncated, so a source with only a few very long ones can
    miss its target. The added columns overwrite existing columns of the same name. Empty input gives empty output.
    """
    if budget < 0 or max_repeats <= 0:
        raise ValueError("budget must not be negative and max_repeats must be positive")
    sized_docs = docs.withColumn(
        "size",
        F.coalesce((word_count() if size is None else size).cast("long"), F.lit(0)),
    )
    sources = _assign_weights(
        sized_docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights
    )
    with_rates = join_lookup(
        sized_docs,
        materialize_for_join(_compute_sampling_rates(sources, budget, max_repeats)),
        source=F.col("source"),
    )
    has_extra_copy = deterministic_uniform(
        "doc_id", text_or_empty(), seed=seed
    ) < F.col("rate") - F.floor("rate")
    return with_rates.withColumn(
        "copies", F.floor("rate") + has_extra_copy.cast("long")
    )


def emit_copies(mix_plan: DataFrame) -> DataFrame:
    """Explode each row from :func:`plan_mix` into ``copies`` rows, numbered from 1 in the ``copy`` column."""
    return mix_plan.where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _assign_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum(F.col("weight").cast("double")).alias("weight")
        )
        return extend(
            join_lookup(sources, source_weights, source=F.col("source")),
            weight="greatest(weight, 0D)",
        )
    if not weights or min(weights) < 0:
        raise ValueError("give at least one weight, and no negative one")
    numbered_sources = with_row_number(sources, [], ["source"], "position")
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return numbered_sources.withColumn(
        "weight", weight_array[(F.col("position") - 1) % len(weights)]
    )


def _compute_sampling_rates(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target size and sampling rate by non-iterative water-filling.

    Sources reach their caps in order of size / weight. Assuming that exactly the preceding sources are capped gives
    each row a candidate ``level`` (tokens per unit of weight) for the uncapped sources. A wrong assumption
    underestimates the level, so the maximum candidate is the correct one.
    """
    running_totals = with_running_aggregates(
        extend(sources, fills_at="try_divide(source_size, weight)"),
        [],
        ["fills_at", "source"],
        capped_size=sum_before("source_size"),
        capped_weight=sum_before("weight"),
        all_size=group_sum("source_size"),
        all_weight=group_sum("weight"),
    )
    remaining_budget = f"{float(budget)}D * all_size - {float(max_repeats)}D * coalesce(capped_size, 0)"
    candidate_levels = extend(
        running_totals,
        level=f"IF(weight > 0, try_divide({remaining_budget}, all_weight - nvl(capped_weight, 0)), 0)",
    )
    with_max_level = with_running_aggregates(
        candidate_levels,
        [],
        ["source"],
        true_level=RunningAggregate("max", "level", whole_group=True),
    )
    targets = extend(
        with_max_level,
        target=f"least({float(max_repeats)}D * source_size, true_level * weight)",
    )
    return targets.selectExpr(
        "source",
        "source_size",
        "target",
        "nvl(try_divide(target, source_size), 0) AS rate",
    )
