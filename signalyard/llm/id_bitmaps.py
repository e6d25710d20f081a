"""Rank rows by ``doc_id`` within each source without sorting them.

Each source's ids are stored as a compressed bitmap, split into **containers** of 64 words of 64 bits. Only non-empty
containers and words are stored, and a container's ``mask`` records which words are present. Two popcount directories
hold the number of ids before each container and each word, so a rank takes two lookups and two popcounts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate, extend, identifier, select
from signalyard.llm.frames import broadcast_if_small, join_lookup
from signalyard.operators.ordered import (
    group_sum,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from signalyard.workspace import checkpoint_and_count, write_and_measure

_CONTAINER = "shiftright(doc_id, 12)"
_WORD = "int(shiftright(doc_id, 6) & 63)"
_BIT = "int(doc_id & 63)"


def build_id_bitmaps(df: DataFrame) -> DataFrame:
    """Return one row per ``source`` and ``container``, with its ``mask``, ``words`` and popcount ``directory``.

    ``base`` counts the source's rows in earlier containers, and ``source_rows`` is the source's total row count.
    ``is_crowded`` flags containers with more rows than set bits: those with duplicate ids, and the last container,
    which holds the null ids. Each task ORs its rows into words as a partial aggregation before the shuffle.
    """
    bits_df = select(
        df,
        "source",
        container=_CONTAINER,
        word=_WORD,
        bit=f"nvl(shiftleft(1L, {_BIT}), 0)",
    )
    words_df = aggregate(
        bits_df, ["source", "container", "word"], bits="bit_or(bit)", n_rows="count(*)"
    )
    merged_df = aggregate(
        words_df,
        ["source", "container"],
        mask="bit_or(shiftleft(1L, word))",
        words="sort_array(collect_list(struct(word, bits))).bits",
        n_rows="sum(n_rows)",
        is_crowded="sum(n_rows) > sum(bit_count(bits))",
    )
    prefix_sums = "aggregate(words, array(0), (sums, word) -> array_append(sums, element_at(sums, -1) + bit_count(word)))"
    containers_df, n_containers = checkpoint_and_count(
        extend(merged_df, directory=prefix_sums)
    )
    aggs = {"base": sum_before("n_rows"), "source_rows": group_sum("n_rows")}
    return extend(
        with_running_aggregates(
            containers_df, ["source"], ["container"], stored_rows=n_containers, **aggs
        ),
        base="nvl(base, 0)",
    )


def with_ranks(df: DataFrame, tiebreak: str) -> tuple[DataFrame, int]:
    """Add a zero-based ``rank`` and ``source_rows`` to each row, and also return the largest source's row count.

    A bitmap cannot distinguish duplicate ids, so rows in ``is_crowded`` containers are ranked by id and ``tiebreak``.
    """
    bitmaps_df, metrics = write_and_measure(
        build_id_bitmaps(df),
        size="nvl(sum(128L + nvl(octet_length(source), 0) + 12 * size(words)), 0)",
        largest="nvl(max(source_rows), 0)",
        crowded="count_if(is_crowded)",
    )
    joined_df = join_lookup(
        df,
        broadcast_if_small(bitmaps_df, metrics.size),
        source=F.col("source"),
        container=F.expr(_CONTAINER),
    )
    output_cols = [*map(identifier, df.columns), "source_rows"]
    word_index = _count_bits_below("mask", _WORD)
    rank_expr = f"base + directory[{word_index}] + {_count_bits_below(f'words[{word_index}]', _BIT)}"
    ranked_df = select(
        joined_df.where("NOT is_crowded") if metrics.crowded else joined_df,
        *output_cols,
        rank=rank_expr,
    )
    if metrics.crowded:
        fallback_df = select(joined_df.where("is_crowded"), *output_cols, "base")
        numbered_df = with_row_number(
            fallback_df, ["source", "base"], ["doc_id", tiebreak], "rank"
        )
        ranked_df = ranked_df.unionByName(
            select(numbered_df, *output_cols, rank="base + rank - 1")
        )
    return ranked_df, metrics.largest


def _count_bits_below(word: str, bit: str) -> str:
    return f"bit_count({word} & ~shiftleft(-1L, {bit}))"
