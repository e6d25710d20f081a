"""A Merkle manifest of a corpus: one root that commits to every document, and a short inclusion proof for each.

Each hash is the lowercase hex SHA-256 of its inputs concatenated as text. A source's leaves are sorted by ``doc_id``.
Each group of ``fan_out`` consecutive nodes, including a shorter final group, is hashed into a parent until one node
remains: the source's **subroot**. The subroots, ordered by source with nulls first, form the **root** in the same way.

Each node is addressed by a **tile** and a slot within it. A tile is a bounded array of slots, reduced by several levels
within a single row, so a source of any size needs only a few shuffles, none of which include texts or leaf proofs.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate, extend, identifier, select
from signalyard.llm.frames import join_lookup, materialize_for_join
from signalyard.llm.id_bitmaps import with_ranks
from signalyard.operators.ordered import with_row_number
from signalyard.workspace import checkpoint_and_count, write_table

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Each proof step holds the concatenated digests of the left and right siblings of a node on the path to the root.
_EMPTY_PROOF = "CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>)"

PROOF_SHA256 = "sha2(array_join(transform(proof, step -> concat(step.before, step.after)), ''), 256)"


@dataclass(frozen=True)
class TreeFormat:
    """Merkle tree settings: leaf ``fields`` and node ``fan_out``. ``tile_levels`` only affects work partitioning."""

    fields: Sequence[str] = DOCUMENT_FIELDS
    fan_out: int = 3
    tile_levels: int = 5

    def __post_init__(self) -> None:
        if (
            not self.fields
            or self.fan_out < 2
            or self.tile_levels < 1
            or self.tile_slots > 1 << 16
        ):
            raise ValueError(
                "a tree needs fields, a fan_out of 2 or more, and tiles of one level to 65,536 slots"
            )

    @property
    def tile_slots(self) -> int:
        return self.fan_out**self.tile_levels

    def leaf(self, column_overrides: Mapping[str, str] | None = None) -> str:
        """Return SQL that hashes a row's fields, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
        values = (
            f"string({identifier((column_overrides or {}).get(field, field))})"
            for field in self.fields
        )
        length_prefixed = (
            f"nvl(concat(string(octet_length({value})), ':', {value}), '-')"
            for value in values
        )
        return f"sha2(concat({', '.join(length_prefixed)}), 256)"


DEFAULT_FORMAT = TreeFormat()


def build_manifest(docs: DataFrame, tree: TreeFormat = DEFAULT_FORMAT) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``rank`` in the source, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Texts are hashed without truncation, and null hashes differently from every value. Duplicate rows get separate
    leaves. Within a source, rows with the same id are ordered by leaf hash, and null ids sort last. Columns not listed
    in ``fields`` are ignored. An empty table has no root and returns no rows.
    """
    return _build_manifest(docs, tree)


def audit_copy(
    docs: DataFrame, copy_columns: Mapping[str, str], tree: TreeFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Run :func:`build_manifest` on rows that also hold a copy's values, and verify each copy in the same scan.

    ``copy_columns`` maps fields to the columns holding their copies. ``folded_root`` is the root recomputed from the
    copy's leaf and the original's proof; the copy is ``verified`` if it matches the manifest root.
    """
    audited = extend(
        _build_manifest(docs, tree, copy=tree.leaf(copy_columns)),
        folded_root=root_from_proof("copy"),
    )
    return extend(audited.drop("copy"), verified="folded_root = root")


def verify_documents(
    docs: DataFrame, manifest: DataFrame, root: str, tree: TreeFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Add ``verified``: whether the manifest, which may be untrusted, proves the row's inclusion under ``root``."""
    valid_leaves = (
        manifest.where(F.expr(root_from_proof("leaf")) == root)
        .select("leaf")
        .distinct()
    )
    joined = join_lookup(
        docs,
        materialize_for_join(extend(valid_leaves, verified="true")),
        leaf=F.expr(tree.leaf()),
    )
    return joined.withColumn("verified", F.col("verified").isNotNull())


def root_from_proof(leaf: str) -> str:
    """Return SQL that recomputes the root from ``leaf`` and the ``proof`` column."""
    return f"aggregate(proof, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def _build_manifest(docs: DataFrame, tree: TreeFormat, **extra_cols: str) -> DataFrame:
    leaves = write_table(
        select(
            docs,
            doc_id="bigint(doc_id)",
            source="string(source)",
            node=tree.leaf(),
            **extra_cols,
        )
    )
    ranked, max_width = with_ranks(leaves, tiebreak="node")
    nodes = ranked.withColumnsRenamed({"source": "tree", "source_rows": "width"})
    proofs = _with_proofs(
        nodes, max_width, tree, lambda subroots: _combine_subroots(subroots, tree)
    )
    return proofs.selectExpr(
        "doc_id",
        "tree AS source",
        "rank",
        "node AS leaf",
        "subroot",
        "root",
        "proof",
        *extra_cols,
    )


def _combine_subroots(subroots: DataFrame, tree: TreeFormat) -> DataFrame:
    """Return each source's ``subroot``, the overall ``root`` and the ``proof`` that links them."""
    sources, count = checkpoint_and_count(
        select(subroots, "node", source="tree", is_named="tree IS NOT NULL")
    )
    numbered = with_row_number(
        sources, [], ["is_named", "source"], "rank", stored_rows=count
    )
    nodes = select(
        numbered, "source", "node", tree="''", rank="rank - 1", width=f"{count}L"
    )
    proofs = _with_proofs(
        nodes, count, tree, lambda roots: extend(roots, root="node", proof=_EMPTY_PROOF)
    )
    return select(proofs, "root", "proof", tree="source", rank="0L", subroot="node")


def _with_proofs(
    nodes: DataFrame,
    max_width: int,
    tree: TreeFormat,
    root_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add a ``proof`` to each ``node``, given its ``rank`` among the ``width`` nodes of its ``tree``.

    ``root_fn`` receives the root of each tree and adds the remaining proof steps, plus columns for all descendants to
    inherit.
    """
    tiles = write_table(_reduce_tiles(nodes, tree))
    roots = select(tiles, "tree", "rank", "width", node="element_at(levels, -1)[0]")
    max_tiles = math.ceil(max_width / tree.tile_slots)
    parents = (
        _with_proofs(roots, max_tiles, tree, root_fn)
        if max_tiles > 1
        else root_fn(roots)
    ).drop("node", "width")
    joined = join_lookup(
        tiles, materialize_for_join(parents), tree=F.col("tree"), rank=F.col("rank")
    )

    strides = ", ".join(str(tree.fan_out**level) for level in range(tree.tile_levels))
    node_index = f"int(slot div array({strides})[height])"
    child_index = f"({node_index} % {tree.fan_out})"
    step = f"""named_struct(
        'before', array_join(slice(level, {node_index} - {child_index} + 1, {child_index}), ''),
        'after', array_join(slice(level, {node_index} + 2, {tree.fan_out - 1} - {child_index}), ''))"""
    proof = f"concat(transform(slice(levels, 1, size(levels) - 1), (level, height) -> {step}), proof)"
    inherited = [name for name in parents.columns if name not in ("rank", "proof")]
    proofs = joined.selectExpr(
        *inherited,
        f"inline(transform(slots, (own, slot) -> struct(own, {proof} AS proof)))",
    )
    return proofs.selectExpr(*inherited, "own.*", "proof")


def _reduce_tiles(nodes: DataFrame, tree: TreeFormat) -> DataFrame:
    """Return one row per tile with its ``rank``, ``width``, ``slots`` and ``levels`` of digests up to the tile root."""
    slot_fields = ", ".join(
        [
            "rank",
            *(name for name in nodes.columns if name not in ("tree", "rank", "width")),
        ]
    )
    keyed = extend(nodes, tile=f"rank div {tree.tile_slots}")
    tiles = aggregate(
        keyed,
        ["tree", "width", "tile"],
        slots=f"sort_array(collect_list(struct({slot_fields})))",
    )

    children = "element_at(levels, -1)"
    group_starts = f"sequence(1, size({children}), {tree.fan_out})"
    level = f"transform({group_starts}, start -> sha2(array_join(slice({children}, start, {tree.fan_out}), ''), 256))"
    # Reduce a level whenever the full tree has multiple nodes at that level, even if this tile has only one.
    strides = ", ".join(str(tree.fan_out**height) for height in range(tree.tile_levels))
    active_strides = f"filter(array({strides}), stride -> stride < width)"
    levels = f"aggregate({active_strides}, array(slots.node), (levels, stride) -> array_append(levels, {level}))"
    return select(
        tiles,
        "tree",
        "slots",
        levels=levels,
        rank="tile",
        width=f"(width - 1) div {tree.tile_slots} + 1",
    )
