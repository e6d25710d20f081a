"""Reachability, PageRank and connected components over a table of distinct ``source_id``, ``target_id`` edges.

Each algorithm iterates joins and aggregations until convergence, so path length is unbounded. Every few iterations,
the result is checkpointed to shared storage to truncate the lineage. Nodes with a high in-degree do not cause skew,
because their incoming values are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame

from signalyard.functions.sql import aggregate, extend, select
from signalyard.operators.joins import lookup_join
from signalyard.operators.sieve import Sieve
from signalyard.operators.union import union_all
from signalyard.workspace import (
    checkpoint_and_measure,
    compute_task_count,
    write_and_measure,
    write_table,
)

_HOPS_PER_JOB = 4
_RANK_STEPS_PER_JOB = 8

# Link tables up to this measured size are broadcast, leaving one shuffle per iteration.
BROADCAST_BYTES_SETTING = "spark.signalyard.maxBroadcastGraphBytes"
_DEFAULT_BROADCAST_BYTES = 16 * 1024 * 1024
_LINK_OVERHEAD_BYTES = 64

_LINKS_PER_FILE = 1_000_000

# Prefiltering is worthwhile once the visited set is this many times larger than the frontier.
_PREFILTER_RATIO = 8


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


class LinkTable:
    """A checkpointed table of links from ``node_id`` to ``next_id``, used for iterative message passing."""

    def __init__(self, links: DataFrame):
        size_expr = f"sum(octet_length(node_id) + octet_length(next_id) + {_LINK_OVERHEAD_BYTES})"
        self.table, stats = checkpoint_and_measure(
            links, size=f"coalesce({size_expr}, 0)"
        )
        self.is_empty = stats.size == 0
        self._broadcast = (
            self.table.hint("broadcast")
            if stats.size <= _get_broadcast_limit(links)
            else None
        )

    def follow(self, values: DataFrame, *extra_keys: str) -> DataFrame:
        """Join each row of ``values`` to its node's outgoing links."""
        join_keys = [*extra_keys, "node_id"]
        if self._broadcast is not None:
            return values.join(self._broadcast, join_keys)
        return lookup_join(self.table, values, join_keys, "inner")


def get_node_ids(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "explode(array(source_id, target_id)) AS node_id"
    ).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    return select(edges, source_id="target_id", target_id="source_id")


def find_reachable_nodes(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the nodes reachable from each ``node_id`` in ``origins`` using breadth-first search.

    Returns ``origin_id``, ``node_id`` and the minimum number of ``hops``; an origin reaches itself in 0 hops. Each
    iteration expands and stores only newly discovered pairs. Later iterations find few, so the much larger visited
    set is prefiltered by the candidate pairs at scan time to avoid reshuffling it on every hop.
    """
    links = LinkTable(select(edges, node_id="source_id", next_id="target_id"))
    keys = ["origin_id", "node_id"]
    size = f"nvl(sum(octet_length(concat_ws('', origin_id, node_id)) + {_LINK_OVERHEAD_BYTES}), 0)"
    seeds = select(origins, origin_id="node_id", node_id="node_id", hops="0").distinct()
    level, stats = write_and_measure(seeds, size=size)
    levels, visited_bytes = [level], stats.size
    while True:
        pairs = select(
            links.follow(levels[-1]), "origin_id", node_id="next_id"
        ).distinct()
        seen = union_all(levels)
        if visited_bytes > max(
            _PREFILTER_RATIO * stats.size, _get_broadcast_limit(edges)
        ):
            pairs, pair_stats = write_and_measure(pairs, pairs="count(*)")
            seen = Sieve.of(pairs, keys, pair_stats.pairs, days=0)(seen)
        level, stats = write_and_measure(
            extend(pairs.join(seen, keys, "left_anti"), hops=str(len(levels))),
            size=size,
        )
        if not stats.size:
            return union_all(levels)
        levels.append(level)
        visited_bytes += stats.size


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node_id``, with a relative error of at most ``tolerance``.

    Dangling nodes distribute their score to all nodes. This only scales the solution, so the loop omits it and the
    final normalization compensates. Every node starts with a rank of 1; ``pending`` tracks the initial rank that is
    still propagating, and its maximum bounds the relative error of every node.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    with_degree = lookup_join(
        edges, aggregate(edges, ["source_id"], degree="count(*)"), ["source_id"]
    )
    weighted = select(
        with_degree,
        node_id="source_id",
        next_id="target_id",
        share=f"{damping}D / degree",
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the table.
    links = LinkTable(
        union_all(
            [
                weighted,
                select(get_node_ids(edges), "node_id", next_id="node_id", share="0D"),
            ]
        )
    )
    ranks = select(links.table.where("share = 0"), "node_id", rank="1D", pending="1D")
    while True:
        for _ in range(_RANK_STEPS_PER_JOB):
            contribs = select(
                links.follow(ranks), "rank", "pending", "share", node_id="next_id"
            )
            ranks = aggregate(
                contribs,
                ["node_id"],
                rank="1 + sum(rank * share)",
                pending="sum(pending * share)",
            )
        ranks, stats = checkpoint_and_measure(
            ranks, total="sum(rank)", error="coalesce(max(pending), 0)"
        )
        if stats.error <= tolerance / (1 + tolerance):
            return select(ranks, "node_id", score=f"rank / {stats.total or 1}D")


def connected_components(links: DataFrame, id_col: str) -> DataFrame:
    """Map each node to the minimum node ID in its connected component, returned as ``parent``.

    ``links`` must point from ``id_col`` to a smaller ``parent``. The minimum nodes are omitted from the result.

    Each iteration redirects the link from a node to its minimum neighbour to that neighbour's own minimum neighbour
    (pointer jumping), and moves the node's other links to the minimum neighbours of both endpoints. This halves path
    lengths; see Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019. An iteration
    is one aggregation and two joins, so no task has to collect the neighbours of a high-degree node.
    """
    links, stats = write_and_measure(links.select(id_col, "parent"), size="count(*)")
    num_files = compute_task_count(links, stats.size, _LINKS_PER_FILE)
    active_bytes = f"nvl(sum(IF(open, 2 * octet_length(string(vertex)) + {_LINK_OVERHEAD_BYTES}, 0)), 0)"
    while True:
        endpoints = links.selectExpr(
            f"stack(2, {id_col}, parent, parent, parent) AS (vertex, lower)"
        )
        # A node has converged once its parent is its only neighbour.
        vertices = aggregate(
            endpoints, ["vertex"], least="min(lower)", open="min(lower) < max(lower)"
        )
        pointers, stats = write_and_measure(
            vertices.where("least < vertex").coalesce(num_files), size=active_bytes
        )
        if not stats.size:
            return select(pointers, **{id_col: "vertex"}, parent="least")
        active = pointers.where("open").select("vertex", "least")
        active = (
            active.hint("broadcast")
            if stats.size <= _get_broadcast_limit(links)
            else active
        )
        df = links.join(active.toDF(id_col, "own"), id_col, "left").join(
            active.toDF("parent", "up"), "parent", "left"
        )
        relinked = select(
            df, one=f"IF(own < parent, own, {id_col})", other="nvl(up, parent)"
        ).where("one <> other")
        links = write_table(
            select(
                relinked, **{id_col: "greatest(one, other)"}, parent="least(one, other)"
            )
        )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node_id`` with its strongly connected ``component``.

    Nodes in singleton components may be omitted.

    Each pass finds two leaders for every node: one among its descendants and one among its ancestors. Nodes whose
    two leaders are equal form that leader's complete component. Nodes that differ in either leader cannot share a
    component, so the edges between them are dropped, splitting the rest into small subgraphs for the next pass.
    """
    components = [
        select(edges.where("false"), node_id="source_id", component="source_id")
    ]
    remaining = edges.select("source_id", "target_id").where("source_id <> target_id")
    while True:
        links = LinkTable(
            _build_bidirectional_links(_trim_sources_and_sinks(remaining))
        )
        if links.is_empty:
            return union_all(components)
        leaders = _find_leaders(links)
        components.append(
            select(
                leaders.where("upstream = downstream"), "node_id", component="upstream"
            )
        )
        unassigned = leaders.where("upstream <> downstream")
        sources, targets = (
            unassigned.withColumnRenamed("node_id", id_col)
            for id_col in ("source_id", "target_id")
        )
        candidate_edges = lookup_join(remaining, sources, ["source_id"], "inner")
        candidate_edges = lookup_join(
            candidate_edges,
            targets,
            ["target_id", "upstream", "downstream"],
            "left_semi",
        )
        remaining = write_table(candidate_edges.select("source_id", "target_id"))


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of source and sink nodes, which cannot be part of a cycle."""
    endpoints = edges.selectExpr(
        "posexplode(array(source_id, target_id)) AS (side, node_id)"
    )
    internal_nodes = aggregate(
        endpoints, ["node_id"], both="min(side) < max(side)"
    ).where("both")
    for id_col in ("source_id", "target_id"):
        edges = lookup_join(
            edges,
            internal_nodes.withColumnRenamed("node_id", id_col),
            [id_col],
            "left_semi",
        )
    return edges


def _build_bidirectional_links(edges: DataFrame) -> DataFrame:
    """Build a ``forward`` and a reverse link for each edge, plus a self-loop in each direction for every node."""
    col_pairs = [
        ("source_id", "target_id"),
        ("source_id", "source_id"),
        ("target_id", "target_id"),
    ]
    links = [
        f"struct(true AS forward, {src} AS node_id, {dst} AS next_id)"
        for src, dst in col_pairs
    ]
    links += [
        f"struct(false AS forward, {dst} AS node_id, {src} AS next_id)"
        for src, dst in col_pairs
    ]
    return edges.selectExpr(f"inline(array({', '.join(links)}))").distinct()


def _find_leaders(links: LinkTable) -> DataFrame:
    """Find each node's ``upstream`` and ``downstream`` leader by label propagation; a node can be its own leader.

    The leader is the node with the smallest hash, so that no ordering of node IDs can degrade the algorithm to
    removing one node per pass.
    """
    keys = ["forward", "node_id"]
    initial_leader = "struct(xxhash64(node_id) AS draw, node_id AS id)"
    leaders = select(
        links.table.where("node_id = next_id"), *keys, leader=initial_leader
    )
    while True:
        for _ in range(_HOPS_PER_JOB):
            joined = links.follow(leaders, "forward")
            messages = select(
                joined,
                "forward",
                "leader",
                stays="node_id = next_id",
                node_id="next_id",
            )
            leaders = aggregate(
                messages,
                keys,
                leader="min(leader)",
                before="min(IF(stays, leader, NULL))",
            )
        leaders, stats = write_and_measure(
            leaders, changed="count_if(leader <> before)"
        )
        if not stats.changed:
            upstream = "max(IF(forward, leader.id, NULL))"
            downstream = "max(IF(forward, NULL, leader.id))"
            return aggregate(
                leaders, ["node_id"], upstream=upstream, downstream=downstream
            )
        # Pointer jumping: adopting the leader's leader doubles the distance covered, so long chains converge quickly.
        leader_lookup = select(leaders, "forward", "leader", via="node_id")
        leaders = (
            select(leaders, *keys, via="leader.id")
            .join(leader_lookup, ["forward", "via"])
            .drop("via")
        )


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return the nodes on a cycle, with their strongly connected component's minimum ID (``cycle_id``) and size."""
    self_loops = select(
        edges.where("source_id = target_id"), node_id="source_id", has_loop="true"
    )
    members = aggregate(
        union_all([strongly_connected_components(edges), self_loops]),
        ["node_id"],
        component="coalesce(max(component), node_id)",
        has_loop="count(has_loop) > 0",
    )
    components = aggregate(
        members, ["component"], cycle_id="min(node_id)", cycle_size="count(*)"
    )
    cycle_nodes = lookup_join(members, components, ["component"]).where(
        "cycle_size > 1 OR has_loop"
    )
    return cycle_nodes.select("node_id", "cycle_id", "cycle_size")
