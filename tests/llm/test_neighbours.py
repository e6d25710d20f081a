"""Test nearest-neighbour search against brute force on synthetic vectors and the sample embeddings."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from signalyard.llm import jobs
from signalyard.llm.neighbours import VectorIndex, build_index
from signalyard.llm.small_world import Graph, GraphSettings
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, rows, element_type="DOUBLE"):
    return make_df(
        spark, f"vec_id BIGINT, embedding ARRAY<{element_type}>", list(rows)
    ).repartition(3)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_knn(vectors: dict[int, list], query_ids, k: int) -> list[dict]:
    ids = np.array(list(vectors))
    matrix = l2_normalize(np.array(list(vectors.values()), float))
    expected = []
    for query_id in query_ids:
        scores = (matrix * l2_normalize(np.array(vectors[query_id], float))).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        expected += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": int(ids[i]),
                "score": float(scores[i]),
            }
            for rank, i in enumerate(top_k, 1)
        ]
    return expected


def compute_recall(actual: list[dict], expected: list[dict]) -> float:
    scores = {(row["query_id"], row["vec_id"]): row["score"] for row in actual}
    hits = [row for row in expected if (row["query_id"], row["vec_id"]) in scores]
    assert len(actual) == len(expected)
    assert all(
        math.isclose(
            scores[row["query_id"], row["vec_id"]], row["score"], abs_tol=1e-14
        )
        for row in hits
    )
    return len(hits) / len(expected)


def make_clustered_vectors(count: int, dimensions: int = 32) -> np.ndarray:
    """Generate vectors split evenly between one dense cluster, many small clusters and Gaussian noise."""
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(41, dimensions))[
        np.where(np.arange(count) % 3, rng.integers(1, 41, count), 0)
    ]
    noise = rng.normal(size=(count, dimensions))
    return np.where(
        (np.arange(count) % 3 == 2)[:, None], noise, centroids + 0.01 * noise
    )


@pytest.mark.parametrize(
    "vectors",
    [np.random.default_rng(1).normal(size=(6200, 64)), make_clustered_vectors(6200)],
)
def test_hnsw_graph_is_well_formed_and_has_high_recall_on_held_out_queries(vectors):
    queries, indexed = np.split(l2_normalize(vectors).astype(np.float32), [200])
    graph, beam_width = Graph.build(indexed, GraphSettings())
    layer_counts = np.diff(graph.offsets) // graph.links - 1
    assert (
        layer_counts[0] > 2
        and (np.diff(layer_counts) <= 0).all()
        and beam_width < len(indexed) / 10
    )
    for node, (start, n_layers) in enumerate(
        zip(graph.offsets, layer_counts, strict=False)
    ):
        slots_by_layer = np.split(
            graph.neighbours[start : graph.offsets[node + 1]],
            graph.links * np.arange(2, n_layers + 1),
        )
        for layer, slots in enumerate(slots_by_layer):
            neighbours = slots[slots >= 0]
            assert (
                node not in neighbours
                and len(set(neighbours)) == len(neighbours)
                and (layer_counts[neighbours] > layer).all()
            )
    ground_truth = np.argsort(
        -l2_normalize(queries.astype(float)) @ l2_normalize(indexed.astype(float)).T
    )[:, :5]
    assert (
        graph.search(queries, beam_width)[:, None, :5] == ground_truth[:, :, None]
    ).any(axis=2).mean() > 0.95


def test_search_merges_results_across_shards_and_query_blocks(spark, tmp_path):
    vectors = dict(enumerate(make_clustered_vectors(3000).tolist()))
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, vectors.items()), "shard", "node", "cell", "score"
    )
    build_index(embeddings_df, str(tmp_path / "index"), shard_bytes=250_000)
    index = VectorIndex(spark.read.parquet(str(tmp_path / "index")))
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    assert collect_sorted_tuples(
        index.nodes, "count(DISTINCT shard)", "count(DISTINCT vec_id)"
    ) == [(5, 3000)]
    actual = collect_dicts(index.search(queries_df, 7, block_bytes=20_000))
    recall = compute_recall(actual, brute_force_knn(vectors, range(0, 3000, 20), 7))
    assert recall > 0.97 and index.recall(queries_df, 7) == pytest.approx(recall)


def test_poorly_tuned_index_reports_low_recall(spark):
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(2).normal(size=(1500, 64)).tolist())
    )
    index = build_index(
        embeddings_df, settings=GraphSettings(links=2, build_beam=2, target_recall=0)
    )
    assert index.recall(embeddings_df.where("vec_id < 50"), 5) < 0.8


def test_duplicate_vectors_break_ties_by_smallest_id_and_preserve_recall(spark):
    random_vectors = np.random.default_rng(4).normal(size=(3000, 16))
    vectors = {
        i: (
            random_vectors[0] * 2.0 ** (i % 5) if i % 3 == 0 else random_vectors[i]
        ).tolist()
        for i in range(3000)
    }
    embeddings_df = make_embeddings_df(spark, vectors.items())
    actual = collect_dicts(
        build_index(embeddings_df).search(embeddings_df.where("vec_id % 50 = 0"), 5)
    )
    expected = brute_force_knn(vectors, range(0, 3000, 50), 5)
    assert compute_recall(actual, expected) > 0.97
    assert_same_rows(
        *(
            [row for row in rows if row["query_id"] % 3 == 0]
            for rows in (actual, expected)
        )
    )


@pytest.mark.parametrize("component", ["FLOAT", "DOUBLE"])
def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, component
):
    valid_vectors = {1: [1.0, 0.0], -2: [-1.0, -0.0], 3: [0.5, 0.5], 4: [0.5, -0.5]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 0.0],
    ]
    rows = [
        *valid_vectors.items(),
        *[(3, valid_vectors[3])] * 3,
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
        (20, [1.0, 2.0, 3.0]),
    ]
    embeddings_df = make_embeddings_df(spark, rows, component)
    for shard_bytes in (10**6, 300):
        result_df = build_index(embeddings_df, shard_bytes=shard_bytes).search(
            embeddings_df, 5
        )
        assert_same_rows(
            collect_dicts(result_df), brute_force_knn(valid_vectors, valid_vectors, 5)
        )


def test_cosine_similarity_is_stable_for_extreme_magnitudes_and_high_dimensions(spark):
    rows = [
        (1, [3e300, 4e300]),
        (2, [4e-300, 3e-300]),
        (3, [1.0] * 100_000),
        (4, [1.0] * 25_000 + [0.0] * 75_000),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    actual = collect_sorted_tuples(
        build_index(embeddings_df).search(embeddings_df, 2),
        "query_id",
        "vec_id",
        "score",
    )
    assert actual == [
        pytest.approx(row)
        for row in [(1, 2, 0.96), (2, 1, 0.96), (3, 4, 0.5), (4, 3, 0.5)]
    ]


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    for indexed_df, queries_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert collect_dicts(build_index(indexed_df).search(queries_df, 5)) == []
    assert build_index(empty_df).recall(single_row_df, 5) is None


def test_job_meets_target_recall_on_largest_sample(spark, sample):
    corpus_dir = sample.parent / "sf0.1"
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(corpus_dir / "embeddings.parquet").to_pylist()
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    result_df = jobs.nearest_neighbours(spark, str(corpus_dir))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(collect_dicts(result_df), expected) > 0.95
