"""Compare graph operators with a Python reference on graphs with hubs, self-loops, long chains and chained cycles."""

import random

import pytest

from signalyard.operators import graph
from tests import graph_model
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.costs import measured


def make_edge_case_graph() -> graph_model.Edges:
    rng = random.Random(6)
    random_edges = {
        (f"n{rng.randrange(30)}", f"n{rng.randrange(30)}") for _ in range(40)
    }
    hub_edges = {(f"s{i}", "hub") for i in range(30)}
    cycle_edges = {
        edge
        for i in range(4)
        for edge in [(f"a{i}", f"b{i}"), (f"b{i}", f"a{i}"), (f"b{i}", f"a{i + 1}")]
    }
    return (
        random_edges
        | hub_edges
        | cycle_edges
        | {("hub", "a0"), ("self", "self"), ("hub", "self")}
    )


def table(spark, edges: graph_model.Edges):
    return make_df(spark, "source_id STRING, target_id STRING", sorted(edges))


@pytest.fixture(params=["broadcast", "shuffled"])
def any_graph_size(request, set_conf):
    if request.param == "shuffled":
        set_conf(graph.BROADCAST_BYTES_SETTING, "0")


def test_reachability_returns_minimum_hop_counts(spark, any_graph_size):
    edges = make_edge_case_graph()
    origins = ["s1", "n3", "self", "absent"]
    reachable_df = graph.find_reachable_nodes(
        table(spark, edges),
        make_df(spark, "node_id STRING", [(name,) for name in origins * 2]),
    )
    assert collect_sorted_tuples(reachable_df) == sorted(
        (origin, node, hops)
        for origin in origins
        for node, hops in graph_model.compute_hop_counts(edges, origin).items()
    )


def test_later_iterations_do_not_reshuffle_visited_pairs(spark, set_conf):
    set_conf(graph.BROADCAST_BYTES_SETTING, "100000")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    origins = [f"o{i}" for i in range(100)]
    hub_edges = {(origin, "hub") for origin in origins} | {
        ("hub", f"leaf{i}") for i in range(200)
    }
    edges = hub_edges | {(f"t{i}", f"t{(i + 1) % 7}") for i in range(7)}
    with measured(spark) as costs:
        reachable_df = graph.find_reachable_nodes(
            table(spark, edges),
            make_df(spark, "node_id STRING", [*zip([*origins, "t0"])]),
        )
    expected = [
        (origin, *node_hops)
        for origin in [*origins, "t0"]
        for node_hops in graph_model.compute_hop_counts(edges, origin).items()
    ]
    assert collect_sorted_tuples(reachable_df) == sorted(expected)
    assert costs.shuffled < 2.5 * len(expected)


def test_page_rank_matches_reference_within_tolerance(spark):
    edges = make_edge_case_graph()
    scores = dict(collect_sorted_tuples(graph.page_rank(table(spark, edges))))
    assert scores == pytest.approx(graph_model.page_rank(edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_cycles_match_strongly_connected_components(spark, any_graph_size):
    edges = make_edge_case_graph()
    assert collect_sorted_tuples(
        graph.find_cycles(table(spark, edges))
    ) == graph_model.cycles(edges)


def test_connected_components_on_long_chain_and_random_graph(spark, any_graph_size):
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(30)] + [
        sorted(rng.sample(range(40, 160), 2)) for _ in range(90)
    ]
    edges = {(f"{larger:03d}", f"{smaller:03d}") for smaller, larger in pairs}
    undirected_edges = edges | {edge[::-1] for edge in edges}
    roots = {
        node: min(graph_model.compute_hop_counts(undirected_edges, node))
        for node in graph_model.nodes_of(edges)
    }
    components_df = graph.connected_components(
        table(spark, edges).toDF("node_id", "parent"), "node_id"
    )
    assert collect_sorted_tuples(components_df) == [
        (node, parent) for node, parent in roots.items() if node != parent
    ]


def test_long_cycle_does_not_require_one_iteration_per_node(spark):
    edges = {(f"r{i:04d}", f"r{(i + 1) % 1000:04d}") for i in range(1000)}
    assert set(
        collect_sorted_tuples(
            graph.find_cycles(table(spark, edges)), "cycle_id", "cycle_size"
        )
    ) == {("r0000", 1000)}


def test_empty_graph_returns_empty_results(spark):
    empty_df = table(spark, set())
    assert (
        collect_sorted_tuples(graph.page_rank(empty_df))
        == collect_sorted_tuples(graph.find_cycles(empty_df))
        == []
    )
    assert (
        collect_sorted_tuples(
            graph.find_reachable_nodes(empty_df, graph.get_node_ids(empty_df))
        )
        == []
    )
