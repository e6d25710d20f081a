"""Hierarchical navigable small world (HNSW) index for one shard, with batched construction and search.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using Hierarchical Navigable
Small World graphs", 2018. Vectors have unit length, so minimizing Euclidean distance maximizes cosine similarity.
"""

from dataclasses import dataclass

import numpy as np

from signalyard.llm.arrays import run_start_mask, counts_to_offsets

# Each candidate is packed into an int64 that sorts by distance: distance bits, node ID, then an "expanded" flag.
_NO_CANDIDATE = np.iinfo(np.int64).max
_EXPANSIONS_PER_STEP = 8
_SCRATCH_BYTES = 32 * 1024 * 1024
_MAX_BATCH = 256

# Vectors are gathered and compared in blocks that fit in the CPU cache.
_BLOCK_BYTES = 120 * 1024

# Number of held-out vectors used to tune the search beam width, and number of neighbours checked for each.
_PROBES = 128
_PROBED_NEIGHBOURS = 10


@dataclass(frozen=True)
class GraphSettings:
    """HNSW parameters. A node has up to ``links`` neighbours on each upper layer and twice as many on the base layer.

    Neighbours are selected from ``build_beam`` candidates. Searches use the smallest beam width that reached
    ``target_recall`` during tuning.
    """

    links: int = 16
    build_beam: int = 64
    target_recall: float = 0.97
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.links <= self.build_beam or not 0 <= self.target_recall <= 1:
            raise ValueError(
                "links must be from 2 to build_beam, and target_recall from 0 to 1"
            )


@dataclass(frozen=True)
class Graph:
    """An HNSW graph in which node ``i`` has the adjacency list ``neighbours[offsets[i]:offsets[i + 1]]``.

    Each list starts with the base layer and has -1 in unused slots. Nodes are numbered from the highest layer down, so
    node 0 is the entry point.
    """

    vectors: np.ndarray
    neighbours: np.ndarray
    offsets: np.ndarray
    links: int

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> tuple["Graph", int]:
        """Build a graph and return it with its tuned beam width. ``vectors`` must be distinct and in random order."""
        levels = np.random.default_rng(settings.seed).exponential(
            1 / np.log(settings.links), len(vectors)
        )
        offsets = counts_to_offsets(
            (np.sort(levels.astype(np.int64))[::-1] + 2) * settings.links
        )
        graph = cls(
            vectors, np.full(offsets[-1], -1, np.int32), offsets, settings.links
        )
        holdout_start = len(vectors) - min(_PROBES, len(vectors) // 2)
        graph._insert(1, holdout_start, settings.build_beam)
        beam_width = graph._fit_beam(holdout_start, settings)
        graph._insert(holdout_start, len(vectors), settings.build_beam)
        return graph, beam_width

    @property
    def batch_size(self) -> int:
        """The number of vectors that can be searched in one batch within the scratch memory budget."""
        n_nodes, dimensions = self.vectors.shape
        bytes_per_vector = n_nodes + 16 * _EXPANSIONS_PER_STEP * self.links * dimensions
        return max(min(_SCRATCH_BYTES // bytes_per_vector, _MAX_BATCH), 1)

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate nearest neighbours per query, sorted by distance and padded with -1."""
        results = []
        for start in range(0, len(queries), self.batch_size):
            batch = queries[start : start + self.batch_size]
            nearest = np.zeros((len(batch), 1), np.int64)
            for layer in range(self._top_layer(0), -1, -1):
                nearest = self._search_layer(
                    batch, nearest, layer, 1 if layer else beam_width
                )
            results.append(nearest)
        return np.concatenate(results)

    def _top_layer(self, nodes: np.ndarray | int) -> np.ndarray:
        return (self.offsets[nodes + 1] - self.offsets[nodes]) // self.links - 2

    def _slots(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        return self.offsets[nodes, None] + np.arange(
            (layer + 1) * self.links if layer else 0, (layer + 2) * self.links
        )

    def _search_layer(
        self, queries: np.ndarray, frontier: np.ndarray, layer: int, beam_width: int
    ) -> np.ndarray:
        n_nodes = len(self.vectors)
        rows = np.arange(len(queries))
        visited = np.zeros(len(queries) * n_nodes, bool)
        beam = np.full((len(queries), beam_width), _NO_CANDIDATE)
        while len(rows):
            to_visit = ((rows * n_nodes).astype(np.int32)[:, None] + frontier)[
                frontier >= 0
            ]
            to_visit = np.sort(to_visit.compress(~visited.take(to_visit)))
            to_visit = to_visit.compress(run_start_mask(to_visit)).astype(np.int64)
            visited[to_visit] = True
            rows = to_visit // n_nodes
            candidates = self._candidates(queries, rows, to_visit - rows * n_nodes)
            closer = np.flatnonzero(candidates < beam[:, -1].take(rows))
            beam = np.sort(
                np.hstack(
                    [
                        beam,
                        _to_padded_matrix(
                            rows[closer], candidates[closer], len(beam), _NO_CANDIDATE
                        ),
                    ]
                )
            )[:, :beam_width]
            unexpanded = beam & 1 == 0
            rows, cols = np.nonzero(
                unexpanded & (np.cumsum(unexpanded, axis=1) <= _EXPANSIONS_PER_STEP)
            )
            beam[rows, cols] |= 1
            frontier = self.neighbours[
                self._slots(_decode_node_ids(beam[rows, cols]), layer)
            ]
        return _decode_node_ids(beam)

    def _candidates(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Pack each ``nodes[i]`` into a candidate with its squared distance to ``queries[rows[i]]``."""
        distances = np.empty(len(nodes), np.float32)
        block_size = max(_BLOCK_BYTES // self.vectors[0].nbytes, 1)
        for start in range(0, len(nodes), block_size):
            block = slice(start, start + block_size)
            diffs = self.vectors.take(nodes[block], axis=0)
            diffs -= queries.take(rows[block], axis=0)
            np.einsum("ij,ij->i", diffs, diffs, out=distances[block])
        return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1

    def _nearest_of(
        self, nodes: np.ndarray, candidate_ids: np.ndarray, k: int
    ) -> np.ndarray:
        rows, cols = np.nonzero(candidate_ids >= 0)
        candidates = self._candidates(
            self.vectors[nodes], rows, candidate_ids[rows, cols]
        )
        return _decode_node_ids(
            np.sort(_to_padded_matrix(rows, candidates, len(nodes), _NO_CANDIDATE))[
                :, :k
            ]
        )

    def _insert(self, start: int, stop: int, beam_width: int) -> None:
        """Insert nodes in batches no larger than the current graph. Nodes in the same batch may link to each other."""
        while start < stop:
            batch = np.arange(
                start, start := min(start + min(start, self.batch_size), stop)
            )
            nearest = np.zeros((len(batch), 1), np.int64)
            for layer in range(self._top_layer(0), -1, -1):
                nodes = batch[self._top_layer(batch) >= layer]
                nearest = self._search_layer(
                    self.vectors[batch], nearest, layer, beam_width if len(nodes) else 1
                )
                if len(nodes):
                    peers = nodes[
                        np.argsort(-self.vectors[nodes] @ self.vectors[nodes].T)[
                            :, : self.links + 1
                        ]
                    ]
                    candidate_ids = np.hstack(
                        [
                            nearest[: len(nodes)],
                            np.where(peers == nodes[:, None], -1, peers),
                        ]
                    )
                    self._choose_links(
                        nodes,
                        self._nearest_of(nodes, candidate_ids, beam_width),
                        layer,
                        self.links,
                    )
                    self._link_back(nodes, layer)

    def _choose_links(
        self, nodes: np.ndarray, nearest: np.ndarray, layer: int, max_links: int
    ) -> None:
        """Link each node to up to ``max_links`` candidates that are closer to it than to any already selected.

        This heuristic keeps link directions diverse and connects clusters. Pruned candidates backfill the list up to
        ``self.links`` neighbours.
        """
        diffs = self.vectors[nearest] - self.vectors[nodes, None]
        dot_products = diffs @ diffs.transpose(0, 2, 1)
        occludes = 2 * dot_products > np.einsum("ijj->ij", dot_products)[:, :, None]
        selected = nearest >= 0
        for rank in range(nearest.shape[1]):
            selected[:, rank + 1 :] &= ~(
                selected[:, rank, None] & occludes[:, rank, rank + 1 :]
            )
        new_links = np.take_along_axis(
            nearest, np.argsort(~selected, stable=True), axis=1
        )[:, :max_links]
        new_links[
            np.arange(new_links.shape[1])
            >= np.maximum(selected.sum(axis=1), self.links)[:, None]
        ] = -1
        slots = self._slots(nodes, layer)
        self.neighbours[slots] = -1
        self.neighbours[slots[:, : new_links.shape[1]]] = new_links

    def _link_back(self, nodes: np.ndarray, layer: int) -> None:
        """Add a reverse link for each link from ``nodes``, reselecting the neighbours of any node that overflows."""
        outgoing = self.neighbours[self._slots(nodes, layer)]
        rows, cols = np.nonzero(outgoing >= 0)
        order = np.argsort(outgoing[rows, cols], stable=True)
        targets = outgoing[rows, cols][order]
        sources = nodes[rows[order]]
        is_first = run_start_mask(targets)
        slots = self._slots(targets[is_first], layer)
        incoming = _to_padded_matrix(np.cumsum(is_first) - 1, sources, len(slots), -1)
        candidate_ids = np.sort(np.hstack([self.neighbours[slots], incoming]))
        candidate_ids[:, 1:][candidate_ids[:, 1:] == candidate_ids[:, :-1]] = -1
        candidate_ids = np.sort(candidate_ids)[:, ::-1]
        capacity = slots.shape[1]
        self.neighbours[slots] = candidate_ids[:, :capacity]
        if (has_overflow := candidate_ids[:, capacity] >= 0).any():
            overflow_nodes = targets[is_first][has_overflow]
            for start in range(0, len(overflow_nodes), self.batch_size):
                batch = slice(start, start + self.batch_size)
                nearest = self._nearest_of(
                    overflow_nodes[batch],
                    candidate_ids[has_overflow][batch],
                    2 * capacity,
                )
                self._choose_links(overflow_nodes[batch], nearest, layer, capacity)

    def _fit_beam(self, n_inserted: int, settings: GraphSettings) -> int:
        """Widen the beam until the held-out vectors reach the target recall or it covers all inserted nodes."""
        beam_width = settings.build_beam
        probes = self.vectors[n_inserted:]
        if n_inserted <= beam_width:
            return beam_width
        k = min(_PROBED_NEIGHBOURS, n_inserted)
        inserted = self.vectors[:n_inserted].astype(np.float64)
        squared_norms = np.einsum("ij,ij->i", inserted, inserted)
        distances = (squared_norms - 2 * (inserted @ probe) for probe in probes)
        ground_truth = np.array(
            [np.argpartition(row, k - 1)[:k].tolist() for row in distances]
        )
        while beam_width < n_inserted:
            if (
                self.search(probes, beam_width)[:, None] == ground_truth[:, :, None]
            ).any(axis=2).mean() >= settings.target_recall:
                break
            beam_width += (beam_width + 1) // 2
        return beam_width


def _decode_node_ids(candidates: np.ndarray) -> np.ndarray:
    return np.where(candidates == _NO_CANDIDATE, -1, (candidates & 0xFFFFFFFF) >> 1)


def _to_padded_matrix(
    rows: np.ndarray, values: np.ndarray, n_rows: int, fill_value: int
) -> np.ndarray:
    """Scatter ``values`` by row index into a matrix padded with ``fill_value``. ``rows`` must be sorted ascending."""
    counts = np.bincount(rows, minlength=n_rows)
    matrix = np.full((n_rows, counts.max()), fill_value)
    matrix[np.arange(counts.max()) < counts[:, None]] = values
    return matrix
