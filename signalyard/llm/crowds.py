"""Find the remaining edges in a dense cluster (``crowd``) of mutually similar documents, such as edits of one text.

The trees connect most of a cluster into one main component, whose members (``inside``) need no further comparison
with each other. Every other member must still be compared with all of its possible matches. Candidates are collected
in buckets (``meeting``) with a left side (``leads``) and a right side. Each bucket is split into tiles of bounded
size that together cover every left-right pair.

A small cluster is a single bucket. That would be quadratic for a large cluster, so its members are compared only if
they share a prefix shingle, with the cluster's common shingles ordered last. This is the positional prefix filter of
Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008, and it has no false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from signalyard.functions.sql import aggregate, extend, select
from signalyard.llm.arrays import offsets_to_row_indices, rebatch_by_key
from signalyard.llm.frames import Columns, map_batches
from signalyard.llm.shingles import ShingleSets
from signalyard.operators.joins import lookup_join
from signalyard.operators.union import union_all
from signalyard.workspace import write_and_measure, write_table

# Up to this many leaf-sized blocks, a single bucket replicates a text about as often as the prefix filter would.
_SMALL_CROWD_BLOCKS = 8

# Members sampled per cluster; their shingles count as common. A poor sample affects run time, not recall.
_SAMPLES = 8

_PREFIX_SCHEMA = "shingle BIGINT, reach BIGINT, size BIGINT, crowd BIGINT, member BIGINT, load DOUBLE, inside BOOLEAN"


def find_remaining_groups(
    nodes: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return ``group`` and ``member`` for the comparisons the oversized ``nodes`` still need, given ``components``."""
    # The same cluster appears in several trees; keying it by its main component deduplicates it.
    labelled_df = extend(
        nodes.join(components, "doc_id", "left"), label="nvl(parent, doc_id)"
    )
    counts_df = aggregate(labelled_df, ["node", "label"], size="count(*)")
    keyed_df = lookup_join(
        labelled_df,
        aggregate(counts_df, ["node"], crowd="min_by(label, struct(-size, label))"),
        ["node"],
    )
    distinct_df = select(
        keyed_df, "crowd", "member", "load", inside="label = crowd"
    ).distinct()
    sizes_df = aggregate(
        distinct_df, ["crowd"], n_blocks="ceil(sum(load))", done="every(inside)"
    ).where("NOT done")
    is_large = f"n_blocks > {_SMALL_CROWD_BLOCKS}"
    members_df, metrics = write_and_measure(
        lookup_join(distinct_df, sizes_df, ["crowd"], "inner"), large=f"any({is_large})"
    )

    sides_df = select(
        members_df.where(f"NOT {is_large}"),
        "*",
        meeting="crowd",
        leads="explode(array(true, false))",
    )
    bucket_dfs = [sides_df.where("NOT (leads AND inside)")]
    if metrics.large:
        large_df = members_df.where(is_large).join(texts, "member")
        bucket_dfs.append(
            _group_by_prefix(_build_prefix_index(large_df, shingle_words, threshold))
        )
    return _tile_candidate_groups(
        union_all(bucket_dfs).select("meeting", "member", "load", "leads")
    )


def _build_prefix_index(
    members: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Index each shingle that could be a member's first overlap with a match; ``reach`` bounds that match's size."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, bounds in rebatch_by_key(batches, "block"):
            for start, end in pairwise(bounds):
                block = batch[start:end]
                sets = ShingleSets.of(block["text"], shingle_words)
                row = offsets_to_row_indices(sets.offsets)
                shingles = sets.hashes[
                    np.lexsort((np.isin(sets.hashes, sets.rows(0, 1).hashes), row))
                ].view(np.int64)
                size = sets.sizes[row]
                remaining = sets.offsets[row + 1] - np.arange(len(row))
                max_match_size = (
                    remaining
                    * (threshold.numerator + threshold.denominator)
                    // threshold.numerator
                    - size
                )
                in_prefix = (row > 0) & (
                    max_match_size * threshold.denominator >= size * threshold.numerator
                )
                member_rows = block.select(["crowd", "member", "load", "inside"]).take(
                    row[in_prefix]
                )
                yield shingles[in_prefix], max_match_size[in_prefix], size[
                    in_prefix
                ], *member_rows.columns

    strata_df = extend(members, probe=f"pmod(member, {_SAMPLES})")
    samples_df = aggregate(
        strata_df, ["crowd", "n_blocks", "probe"], text="min(struct(member, text)).text"
    )
    sample_text_df = aggregate(
        samples_df,
        ["crowd", "n_blocks"],
        text="array_join(sort_array(collect_list(text)), ' ')",
    )
    # The concatenated sample text has a null member, so it sorts first in each block.
    part_dfs = [
        extend(sample_text_df, part="explode(sequence(0L, n_blocks - 1))"),
        extend(members, part="pmod(member, n_blocks)"),
    ]
    blocks_df = extend(union_all(part_dfs), block="xxhash64(crowd, part)").repartition(
        "block"
    )
    return write_table(
        map_batches(
            blocks_df.sortWithinPartitions("block", "member"),
            extract_prefixes,
            _PREFIX_SCHEMA,
        )
    )


def _group_by_prefix(prefixes: DataFrame) -> DataFrame:
    """Bucket candidates by prefix shingle, with the smaller set of each pair on the left side.

    Each shingle has two buckets: one whose left side is in the main component, and one whose left side is not.
    """
    sides_expr = """stack(3, inside, true, reach >= size, false, false, true, true, false, NOT inside)
        AS (led_from_inside, leads, attends)"""
    sides_df = prefixes.selectExpr("*", sides_expr).where("attends")
    bucketed_df = extend(sides_df, meeting="xxhash64(crowd, shingle, led_from_inside)")
    bound_exprs = {
        "smallest": "min(IF(leads, size, NULL))",
        "farthest": "max(IF(leads, NULL, reach))",
    }
    bounds_df = aggregate(bucketed_df, ["meeting"], **bound_exprs)
    candidates_df = lookup_join(
        bucketed_df, bounds_df.where("smallest <= farthest"), ["meeting"], "inner"
    )
    return candidates_df.where("IF(leads, size <= farthest, smallest <= reach)")


def _tile_candidate_groups(buckets: DataFrame) -> DataFrame:
    """Split buckets into tiles. Buckets with the same members hash to the same ``name`` and are deduplicated."""
    stats_df = aggregate(
        buckets,
        ["meeting"],
        name="bit_xor(xxhash64(member, leads))",
        several="min(member) < max(member)",
        n_leading="ceil(sum(IF(leads, load, 0)))",
        n_other="ceil(sum(IF(leads, 0, load)))",
    )
    block_pairs_df = extend(
        lookup_join(buckets, stats_df.where("several"), ["meeting"], "inner"),
        block="pmod(member, IF(leads, n_leading, n_other))",
        facing="explode(sequence(0L, IF(leads, n_other, n_leading) - 1))",
    )
    tile_id = "IF(leads, xxhash64(name, block, facing), xxhash64(name, facing, block))"
    return select(block_pairs_df, "member", group=tile_id).distinct()
