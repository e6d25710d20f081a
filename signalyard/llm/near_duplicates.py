"""Near-duplicate detection using a Chosen Path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018.

1. Documents with identical shingle sets are linked up front and deduplicated to one representative.
2. In each of several trees, a node samples a few MinHash tokens and partitions its documents into one child per token
   value, recursing until the node is small. Similar documents are likely to share at least one path.
3. Each leaf compares its sketches pairwise. Candidates are linked only after verification on the full shingle sets.
   Each group emits a spanning forest of its edges rather than all pairs.
4. Splitting cannot shrink a *dense node* (or crowd), a large node of mutually similar documents. It is partitioned
   into random leaves, differently in each tree, which links most of its members in linear time.
   :mod:`signalyard.llm.crowds` then generates the candidate groups for the remaining members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate, extend, select
from signalyard.llm.arrays import (
    SLICE_BYTES,
    Texts,
    local_components,
    mix64,
    counts_to_offsets,
    row_sums,
    slice_by_size,
    split_batches,
    rebatch_by_key,
)
from signalyard.llm.crowds import find_remaining_groups
from signalyard.llm.frames import (
    Columns,
    broadcast_if_small,
    document_key,
    select_keyed_texts,
    join_lookup,
    map_batches,
    materialize_for_join,
)
from signalyard.llm.shingles import NUM_MINHASH_TOKENS, ShingleSets
from signalyard.operators.graph import connected_components
from signalyard.operators.joins import lookup_join
from signalyard.operators.union import union_all
from signalyard.workspace import compute_task_count, write_and_measure, write_table

# A split retains branches * similarity of a node's pairs. At or above this fraction, it prunes too few to be useful.
_DENSE_PAIR_RETENTION = 0.8
_DENSITY_PROBES = 16

_DOCUMENTS_PER_FILE = 100_000
_SHINGLES_PER_LEAF = 500_000
_LEAVES_NEEDED = "ceil(sum(load))"

# Identifies a document within the trees. A hash collision only causes extra comparisons.
_MEMBER_KEY = "xxhash64(doc_id, text_hash)"

# ``sketch`` stores one byte of each token, which is enough for comparison; ``detail`` stores the other three.
_SKETCH_SCHEMA = """doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, digest_high BIGINT, digest_low BIGINT,
    sketch BINARY, detail BINARY"""


@dataclass(frozen=True)
class ChosenPathSettings:
    """Settings for the Chosen Path similarity join.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. Pairs are verified on the full sets of 64-bit shingle hashes, so only a hash collision can cause
    a false positive. A leaf holds at most ``leaf_size`` documents, and fewer if they are long.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    recall: float = 0.9999
    leaf_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must lie between 0.5 and 1, and recall between 0 and 1"
            )
        if self.shingle_words < 1 or self.leaf_size < 2:
            raise ValueError(
                "a shingle needs a word, and a leaf room for two documents"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch tokens for a candidate pair. Uses half of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances()), (1 - self.recall) / 2)
        )

    @property
    def branches(self) -> int:
        """Number of tokens sampled per node, chosen so a candidate pair shares more than one child on average."""
        return NUM_MINHASH_TOKENS // self.least_agreement + 1

    @property
    def trees(self) -> int:
        """Number of trees needed to stay within the other half of the false negative budget.

        The paths a pair shares in a tree form a branching process; the tree misses the pair if it goes extinct.
        """
        match_rates, extinction_probs = (
            np.arange(self.least_agreement, NUM_MINHASH_TOKENS + 1)
            / NUM_MINHASH_TOKENS,
            0,
        )
        for _ in range(1000):
            extinction_probs = (
                1 - match_rates + match_rates * extinction_probs
            ) ** self.branches
        match_probs = self._agreement_chances()[self.least_agreement :]
        return next(
            num_trees
            for num_trees in count(1)
            if match_probs @ extinction_probs**num_trees <= (1 - self.recall) / 2
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair exactly at the threshold."""
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_MINHASH_TOKENS, n)
                * p_match**n
                * p_mismatch ** (NUM_MINHASH_TOKENS - n)
                for n in range(NUM_MINHASH_TOKENS + 1)
            ]
        )


DEFAULT_SEARCH = ChosenPathSettings()


def group_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.
    ``component_id`` is the smallest id in the component, and ``kept`` is true if that is the row's own id. A text that
    is null or has no words has no shingles and no edges. Rows with the same id count as one document, which can match
    through any of its texts. A row with a null id has no edges and a null component, and is kept. Other input columns
    are ignored.
    """
    texts = select_keyed_texts(docs)
    raw_sketches = map_batches(
        texts, lambda batches: _compute_sketches(batches, settings), _SKETCH_SCHEMA
    )
    sketches, metrics = write_and_measure(raw_sketches, size="count(*)")
    num_files = compute_task_count(docs, metrics.size, _DOCUMENTS_PER_FILE)
    distinct_sets, duplicate_edges = _deduplicate_shingle_sets(
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL"), settings, num_files
    )

    leaves, dense_members = _build_trees(distinct_sets, settings, num_files)
    groups = write_table(
        _find_candidate_groups(leaves, distinct_sets, settings).coalesce(num_files)
    )
    candidate_keys = (
        union_all([groups] if dense_members is None else [groups, dense_members])
        .select("member")
        .distinct()
        .coalesce(num_files)
    )
    candidate_texts = extend(texts, member=_MEMBER_KEY).join(
        materialize_for_join(candidate_keys), "member", "left_semi"
    )
    candidates = write_table(
        candidate_texts.where("doc_id IS NOT NULL").dropDuplicates(["member", "doc_id"])
    )

    components = connected_components(
        _verify_candidate_groups(groups, candidates, settings).unionByName(
            duplicate_edges
        ),
        "doc_id",
    )
    if dense_members is not None:
        remaining_groups = find_remaining_groups(
            dense_members,
            components,
            candidates,
            settings.shingle_words,
            settings.exact_threshold,
        )
        components = connected_components(
            components.unionByName(
                _verify_candidate_groups(remaining_groups, candidates, settings)
            ),
            "doc_id",
        )
    with_components = extend(
        sketches.join(components, "doc_id", "left"), component_id="nvl(parent, doc_id)"
    )
    return select(
        with_components,
        "doc_id",
        "text_hash",
        "n_shingles",
        "component_id",
        kept="parent IS NULL",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Return the rows kept by :func:`group_near_duplicates` with all their columns, deduplicated by document key."""
    keep_flags = aggregate(
        group_near_duplicates(docs, settings),
        list(document_key()),
        kept="any(kept)",
        n="count(*)",
    )
    keyed_rows = docs.select(
        F.struct("*").alias("row"),
        *(key.alias(name) for name, key in document_key().items()),
    )
    duplicate_keys = materialize_for_join(
        keep_flags.where("NOT kept OR n > 1").drop("n")
    )
    flagged_rows = join_lookup(
        keyed_rows, duplicate_keys, **{name: F.col(name) for name in document_key()}
    )
    deduplicated_rows = flagged_rows.where("kept").dropDuplicates(list(document_key()))
    return flagged_rows.where("kept IS NULL").union(deduplicated_rows).select("row.*")


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], settings: ChosenPathSettings
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        shingle_sets = ShingleSets.of(batch["text"], settings.shingle_words)
        token_bytes = (
            shingle_sets.minwise_tokens()
            .view(np.uint8)
            .reshape(len(batch), NUM_MINHASH_TOKENS, 4)
        )
        sketch, detail = (
            [row.tobytes() for row in part]
            for part in (token_bytes[..., 0], token_bytes[..., 1:])
        )
        yield batch["doc_id"], batch[
            "text_hash"
        ], shingle_sets.sizes, *shingle_sets.digests(), sketch, detail


def _deduplicate_shingle_sets(
    sketches: DataFrame, settings: ChosenPathSettings, num_files: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each distinct shingle set, and the edges from its duplicates to it.

    The ``load`` column is the fraction of a leaf's capacity that the document uses.
    """
    digest_cols = ["digest_high", "digest_low"]
    representative_expr = "min(struct(doc_id, text_hash, n_shingles, sketch, detail))"
    grouped = aggregate(sketches, digest_cols, first=representative_expr, n="count(*)")
    leaf_fraction = f"least(greatest(1 / {settings.leaf_size}, n_shingles / {_SHINGLES_PER_LEAF}), 0.5D)"
    # Multiples of a power of two sum exactly in any order, so a retried task produces the same leaves.
    load_expr = f"ceil({leaf_fraction} * 65536) / 65536"
    distinct_sets = write_table(
        extend(
            grouped.select(*digest_cols, "first.*", "n"),
            member=_MEMBER_KEY,
            load=load_expr,
        ).coalesce(num_files)
    )
    representatives = materialize_for_join(
        select(distinct_sets.where("n > 1"), *digest_cols, parent="doc_id")
    )
    duplicates = sketches.join(representatives, digest_cols).where("doc_id != parent")
    return distinct_sets, duplicates.select("doc_id", "parent")


def _build_trees(
    distinct_sets: DataFrame, settings: ChosenPathSettings, num_files: int
) -> tuple[DataFrame, DataFrame | None]:
    """Build all trees together and return the leaf members and the dense node members (``None`` if there are none).

    Most documents are singletons or in a leaf after the first split, so that split does not shuffle sketches. Later
    iterations split twice.
    """
    root_exprs = ", ".join(
        f"xxhash64({settings.seed}, {tree})" for tree in range(settings.trees)
    )
    children = _split_nodes(
        extend(distinct_sets, node=f"explode(array({root_exprs}))"), settings
    ).select("node", "member", "load")
    node_sizes = aggregate(
        children, ["node"], size="count(*)", n_leaves=_LEAVES_NEEDED
    ).where("size > 1")
    with_sizes = lookup_join(children, node_sizes, ["node"], "inner").coalesce(
        num_files
    )
    level, metrics = write_and_measure(with_sizes, large="count_if(n_leaves > 1)")
    leaves = [level.where("n_leaves = 1").select("node", "member")]
    dense_members = []
    large_node_members = level.where("n_leaves > 1").select("node", "member")
    frontier = distinct_sets.join(
        broadcast_if_small(large_node_members, 32 * metrics.large), "member"
    )
    is_dense = "NOT splits AND n_leaves > 1"
    while metrics.large:
        with_split_flags = lookup_join(
            frontier, _evaluate_splits(frontier, settings), ["node"], "inner"
        ).coalesce(num_files)
        level, metrics = write_and_measure(
            with_split_flags, large="count_if(splits)", crowded=f"any({is_dense})"
        )
        random_leaf = "xxhash64(node, pmod(xxhash64(node, member), n_leaves))"
        leaves.append(
            select(level.where("NOT splits"), node=random_leaf, member="member")
        )
        if metrics.crowded:
            dense_members.append(
                level.where(is_dense).select("node", "member", "doc_id", "load")
            )
        frontier = _split_nodes(_split_nodes(level.where("splits"), settings), settings)
    return union_all(leaves), union_all(dense_members) if dense_members else None


def _split_nodes(members: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Assign each member to one child node per sampled token, keyed by the member's value for that token."""
    token_indices = [
        f"int(pmod(xxhash64(node, {branch}), {NUM_MINHASH_TOKENS}))"
        for branch in range(settings.branches)
    ]
    child_exprs = ", ".join(
        f"xxhash64(node, {branch}, substr(sketch, {token_index} + 1, 1), substr(detail, 3 * {token_index} + 1, 3))"
        for branch, token_index in enumerate(token_indices)
    )
    return select(
        members,
        "member",
        "doc_id",
        "load",
        "sketch",
        "detail",
        node=f"explode(array({child_exprs}))",
    )


def _evaluate_splits(members: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Compute each node's required leaf count and ``splits`` flag, sampling a few pairs to detect dense nodes."""
    with_probes = extend(
        members, probe=f"pmod(member, {_DENSITY_PROBES})", draw="xxhash64(member, node)"
    )
    pair_aggs = {"one": "min_by(sketch, draw)", "other": "max_by(sketch, draw)"}
    probes = aggregate(
        with_probes, ["node", "probe"], size="count(*)", load="sum(load)", **pair_aggs
    )
    match_count = f"size(filter(sequence(1, {NUM_MINHASH_TOKENS}), i -> substr(one, i, 1) = substr(other, i, 1)))"
    node_aggs = {
        "size": "sum(size)",
        "n_leaves": _LEAVES_NEEDED,
        "agreement": f"avg(IF(size > 1, {match_count}, NULL))",
    }
    should_split = f"n_leaves > 1 AND nvl(agreement, {NUM_MINHASH_TOKENS}) < {_DENSE_PAIR_RETENTION / settings.branches * NUM_MINHASH_TOKENS}"
    return select(
        aggregate(probes, ["node"], **node_aggs).where("size > 1"),
        "node",
        "n_leaves",
        splits=should_split,
    )


def _find_candidate_groups(
    leaves: DataFrame, distinct_sets: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Group the members connected by similar sketches in each leaf, deduplicating identical groups across leaves."""
    min_matches = settings.least_agreement

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, leaf_offsets in rebatch_by_key(batches, "node"):
            sketches = Texts.of(batch["sketch"]).data.reshape(-1, NUM_MINHASH_TOKENS)
            members = batch["member"].to_numpy()
            labels = np.arange(len(batch))
            rows = np.arange(len(batch))
            remaining_in_leaf = (
                np.repeat(leaf_offsets[1:], np.diff(leaf_offsets)) - rows - 1
            )
            for distance in range(1, remaining_in_leaf.max() + 1):
                rows = rows[remaining_in_leaf[rows] >= distance]
                unlinked_rows = rows[labels[rows] != labels[rows + distance]]
                match_counts = np.count_nonzero(
                    sketches[unlinked_rows] == sketches[unlinked_rows + distance],
                    axis=1,
                )
                matched_rows = unlinked_rows[match_counts >= min_matches]
                if len(matched_rows):
                    labels = local_components(
                        len(batch),
                        labels[matched_rows],
                        labels[matched_rows + distance],
                    )[labels]
            group_ids = np.zeros(len(batch), np.int64)
            np.add.at(group_ids, labels, mix64(members).view(np.int64))
            has_match = np.bincount(labels)[labels] > 1
            yield group_ids[labels[has_match]], members[has_match]

    leaf_sketches = (
        leaves.join(distinct_sets.select("member", "sketch"), "member")
        .repartition("node")
        .sortWithinPartitions("node")
    )
    return map_batches(
        leaf_sketches, compare_sketches, "`group` BIGINT, member BIGINT"
    ).distinct()


def _verify_candidate_groups(
    groups: DataFrame, candidates: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Verify each candidate group on its full shingle sets.

    Returns an edge from each non-root document to its ``parent``, the smallest id connected to it within the group.
    """
    threshold = settings.exact_threshold

    def compare_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, group_offsets in rebatch_by_key(batches, "group"):
            group_bytes = row_sums(
                np.diff(Texts.of(batch["text"]).offsets), group_offsets
            )
            for group_slice in slice_by_size(group_bytes, SLICE_BYTES):
                chunk, chunk_offsets = batch[
                    group_offsets[group_slice.start] : group_offsets[group_slice.stop]
                ], counts_to_offsets(np.diff(group_offsets)[group_slice])
                shingle_sets, doc_ids = (
                    ShingleSets.of(chunk["text"], settings.shingle_words),
                    chunk["doc_id"].to_numpy(),
                )
                labels = [
                    start
                    + local_components(
                        end - start,
                        *shingle_sets.rows(start, end).similar_pairs(threshold),
                    )
                    for start, end in pairwise(chunk_offsets)
                ]
                parents = doc_ids[np.concatenate(labels)]
                yield doc_ids[parents != doc_ids], parents[parents != doc_ids]

    group_texts = (
        groups.join(candidates, "member")
        .select("group", "doc_id", "text")
        .repartition("group")
    )
    return map_batches(
        group_texts.sortWithinPartitions("group", "doc_id"),
        compare_shingle_sets,
        "doc_id BIGINT, parent BIGINT",
    )
