"""Approximate nearest neighbour search by cosine similarity, merging results from one small-world graph per shard.

An *embeddings* table has an integer ``vec_id`` and an array ``embedding``; other columns are ignored. A row is skipped
if its id is null, or if its vector is null, empty, all zeros or has a null or non-finite component. Vectors of
different dimensions are never compared, and duplicate rows count once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from signalyard.functions.sql import aggregate, extend, select
from signalyard.llm.arrays import (
    run_start_mask,
    expand_ranges,
    counts_to_offsets,
    run_offsets,
)
from signalyard.llm.frames import Columns, map_batches
from signalyard.llm.small_world import Graph, GraphSettings
from signalyard.workspace import write_table

DEFAULT_SETTINGS = GraphSettings()

# Minimum shard size when splitting a small table across cores for parallelism.
_MIN_SHARD_VECTORS = 1000
_COMPONENTS_PER_BATCH = 1 << 22

_NODE_SCHEMA = (
    "shard INT, node INT, vec_id BIGINT, neighbours ARRAY<INT>, links INT, beam INT"
)


@dataclass(frozen=True)
class VectorIndex:
    """A persisted graph index with one row per vector: its ``shard``, ``node`` and flattened ``neighbours`` array.

    Vectors with the same direction share a node, so a search cannot get stuck in a cluster of duplicates. Only a node's
    first row stores the array. Reload a saved index with ``VectorIndex(spark.read.parquet(path))``.
    """

    nodes: DataFrame

    def search(
        self, queries: DataFrame, k: int, *, block_bytes: int = 32 * 1024 * 1024
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision cosine similarity of the original vectors, with ties broken by smaller id.
        A query's own id is excluded. It gets all candidates if there are fewer than ``k``, and no rows if there are
        none. Queries with the same id are ranked together. Each task searches one shard for about ``block_bytes`` of
        queries.
        """
        return self._nearest(queries, k, block_bytes, exact=False)

    def recall(
        self, queries: DataFrame, k: int, *, block_bytes: int = 1024 * 1024
    ) -> float | None:
        """Compute recall@k for :meth:`search`. This runs a brute-force search over every vector."""
        approximate_results = select(
            self.search(queries, k), "query_id", "vec_id", is_found="true"
        ).distinct()
        ground_truth = self._nearest(queries, k, block_bytes, exact=True).join(
            approximate_results, ["query_id", "vec_id"], "left"
        )
        return ground_truth.selectExpr("try_divide(count(is_found), count(*))").first()[
            0
        ]

    def _nearest(
        self, queries: DataFrame, k: int, block_bytes: int, exact: bool
    ) -> DataFrame:
        if k < 1:
            raise ValueError("k must be at least 1")
        valid_queries = write_table(_filter_valid_embeddings(queries).distinct())
        num_shards = self.nodes.selectExpr("nvl(max(shard), 0) + 1").first()[0]
        num_blocks = max(math.ceil(_estimate_size(valid_queries).size / block_bytes), 1)

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for rows in _group_by_dimension(batches):
                query_rows = rows.filter(rows["node"].is_null())
                index_rows = rows.filter(rows["node"].is_valid())
                if len(query_rows) and len(index_rows):
                    yield from _Shard(index_rows).nearest(
                        query_rows["vec_id"].to_numpy(),
                        _scale_vectors(query_rows),
                        k,
                        exact,
                    )

        # Replicate shards and query blocks so that each (shard, block) pair gets its own partition.
        shard_partition_ids = f"explode(sequence(shard * {num_blocks}, shard * {num_blocks} + {num_blocks - 1}))"
        query_partition_ids = f"explode(sequence(pmod(hash(vec_id, embedding), {num_blocks}), {num_shards * num_blocks - 1}, {num_blocks}))"
        replicated = extend(self.nodes, cell=shard_partition_ids).unionByName(
            extend(valid_queries, cell=query_partition_ids), allowMissingColumns=True
        )
        partitioned = replicated.repartitionById(num_shards * num_blocks, "cell")
        candidates = map_batches(
            partitioned,
            search_partition,
            "query_id BIGINT, vec_id BIGINT, score DOUBLE",
        )
        rank_expr = "dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return (
            candidates.selectExpr("query_id", rank_expr, "vec_id", "score")
            .where(f"rank <= {k}")
            .distinct()
        )


def build_index(
    embeddings: DataFrame,
    path: str | None = None,
    settings: GraphSettings = DEFAULT_SETTINGS,
    *,
    shard_bytes: int = 32 * 1024 * 1024,
) -> VectorIndex:
    """Index all valid embeddings and write the index to the new directory ``path``, or to the shared directory.

    Rows are partitioned round-robin, regardless of id or value, into shards of at most about ``shard_bytes`` of
    doubles. An empty table produces an index that returns no results.
    """
    vectors = _filter_valid_embeddings(embeddings)
    metrics = _estimate_size(vectors)
    num_cores = embeddings.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(metrics.size / shard_bytes),
        min(num_cores, metrics.vectors // _MIN_SHARD_VECTORS),
        1,
    )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_build_shard(rows, settings) for rows in _group_by_dimension(batches))

    sharded_vectors = extend(
        vectors.repartition(num_shards), shard="spark_partition_id()"
    )
    schema = f"{_NODE_SCHEMA}, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    return VectorIndex(
        write_table(map_batches(sharded_vectors, index_partition, schema), path)
    )


class _Shard:
    """The in-memory index rows for one shard and vector dimension, sorted by node and id."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _scale_vectors(rows)
        self.norms = _norms(self.vectors)
        self.members = run_offsets(rows["node"].to_numpy())
        adjacency_lists = rows["neighbours"].combine_chunks()
        self.beam = rows["beam"][0].as_py()
        offsets = adjacency_lists.offsets.to_numpy()[self.members].astype(np.int64)
        unit_vectors = _unit_vectors(self.vectors[self.members[:-1]])
        self.graph = Graph(
            unit_vectors,
            adjacency_lists.values.to_numpy(),
            offsets,
            rows["links"][0].as_py(),
        )

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, exact: bool
    ) -> Iterator[Columns]:
        beam_width = len(self.graph.vectors) if exact else max(self.beam, 2 * k)
        # Single precision may misorder near ties, so over-fetch candidates for reranking.
        num_candidates = min(beam_width, 4 * (k + 1))
        batch_size = max(
            _COMPONENTS_PER_BATCH
            // max(beam_width, num_candidates * (k + 1) * queries.shape[1]),
            1,
        )
        for start in range(0, len(queries), batch_size):
            query_slice = slice(start, start + batch_size)
            if exact:
                node_starts = self.members[:-1]
                nodes = np.argsort(
                    -(queries[query_slice] @ self.vectors.T)[:, node_starts]
                    / self.norms[node_starts]
                )
            else:
                nodes = self.graph.search(
                    _unit_vectors(queries[query_slice]), beam_width
                )
            yield self._best_members(
                query_ids[query_slice],
                queries[query_slice],
                nodes[:, :num_candidates],
                k,
            )

    def _best_members(
        self, query_ids: np.ndarray, queries: np.ndarray, nodes: np.ndarray, k: int
    ) -> Columns:
        """Rerank the vectors in the candidate nodes and return the top ``k`` per query.

        Vectors in the same node tie, so only the first ``k`` are needed, plus one in case of a self-match.
        """
        query_indices, positions = np.nonzero(nodes >= 0)
        counts = np.minimum(np.diff(self.members), k + 1)[
            nodes[query_indices, positions]
        ]
        query_indices, candidates = np.repeat(query_indices, counts), expand_ranges(
            self.members[nodes[query_indices, positions]], counts
        )
        is_not_self = self.ids[candidates] != query_ids[query_indices]
        query_indices = query_indices[is_not_self]
        candidates = candidates[is_not_self]
        scores = (self.vectors[candidates] * queries[query_indices]).sum(axis=1) / (
            self.norms[candidates] * _norms(queries)[query_indices]
        )
        offsets = run_offsets(query_indices)
        top_k = np.lexsort((self.ids[candidates], -scores, query_indices))[
            expand_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
        ]
        return (
            query_ids[query_indices[top_k]],
            self.ids[candidates[top_k]],
            scores[top_k],
        )


def _build_shard(rows: pa.Table, settings: GraphSettings) -> Columns:
    unit_vectors = _unit_vectors(_scale_vectors(rows))
    ids = rows["vec_id"].to_numpy()
    vector_keys = unit_vectors.view(
        np.dtype((np.void, unit_vectors.strides[0]))
    ).ravel()
    _, unique_indices, inverse_indices = np.unique(
        vector_keys, return_index=True, return_inverse=True
    )
    permutation = np.random.default_rng(settings.seed).permutation(len(unique_indices))
    graph, beam_width = Graph.build(unit_vectors[unique_indices[permutation]], settings)

    nodes = np.argsort(permutation)[inverse_indices]
    order = np.lexsort((ids, nodes))
    order = order[run_start_mask(nodes[order], ids[order])]
    list_sizes = np.diff(graph.offsets)[nodes[order]] * run_start_mask(nodes[order])
    adjacency_lists = pa.LargeListArray.from_arrays(
        counts_to_offsets(list_sizes), graph.neighbours
    )
    shard, embedding = (
        rows[name].take(order).combine_chunks() for name in ("shard", "embedding")
    )
    return (
        shard,
        nodes[order],
        ids[order],
        adjacency_lists,
        [settings.links] * len(order),
        [beam_width] * len(order),
        embedding,
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    embedding_expr = f"CAST(embedding AS ARRAY<{'FLOAT' if is_float32 else 'DOUBLE'}>)"
    is_finite_nonzero = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    typed_embeddings = select(
        embeddings, vec_id="bigint(vec_id)", embedding=embedding_expr
    )
    return typed_embeddings.where(f"vec_id IS NOT NULL AND {is_finite_nonzero}")


def _estimate_size(vectors: DataFrame) -> Row:
    """Return the ``vectors`` count and their estimated byte ``size`` as doubles, with overhead for ids and edges."""
    return aggregate(
        vectors, [], vectors="count(*)", size="nvl(sum(128 + 8L * size(embedding)), 0)"
    ).first()


def _group_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    if buffered_batches := list(batches):
        rows = pa.Table.from_batches(buffered_batches)
        dimensions = pc.list_value_length(rows["embedding"])
        yield from (
            rows.filter(pc.equal(dimensions, dimension))
            for dimension in dimensions.unique()
        )


def _scale_vectors(rows: pa.Table) -> np.ndarray:
    """Return the vectors as doubles, each scaled by a power of two.

    Scaling preserves cosine similarity and prevents overflow or underflow when computing norms.
    """
    vectors = (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return L2-normalized float32 vectors. Adding zero converts -0.0 to 0.0."""
    return (vectors / _norms(vectors)[:, None]).astype(np.float32) + np.float32(0)
