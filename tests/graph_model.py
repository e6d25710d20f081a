"""Plain Python reference implementations of snapshot decoding and graph algorithms, favouring clarity over speed."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tests.builders import SERVICE, TRAFFIC

Edges = set[tuple[str, str]]


@dataclass
class Snapshot:
    snapshot_id: int
    project: str
    taken_at: datetime
    nodes: list[dict]
    edges: list[dict]

    def node(self, node_id: str) -> dict | None:
        return next(
            (
                node
                for node in reversed(self.nodes)
                if node_id and node["id"] == node_id
            ),
            None,
        )


def _decode_fields(data: bytes) -> dict[int, list]:
    stream, fields = iter(data), defaultdict(list)

    def read_varint(byte: int) -> int:
        return byte if byte < 128 else byte - 128 + (read_varint(next(stream)) << 7)

    for first_byte in stream:
        field_number, wire_type = divmod(read_varint(first_byte), 8)
        if field_number == 0:
            raise KeyError(field_number)
        if wire_type == 0:
            fields[field_number].append(read_varint(next(stream)))
        else:
            size = (
                read_varint(next(stream)) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
            fields[field_number].append(bytes([next(stream) for _ in range(size)]))
    return fields


def _decode_text(values: list[bytes]) -> str:
    return values[-1].decode() if values else ""


def _decode_value(data: bytes):
    decoders = {
        2: lambda raw: struct.unpack("<d", raw)[0],
        3: bytes.decode,
        4: bool,
        5: lambda raw: _decode_properties([raw]),
        6: lambda raw: [_decode_value(item) for item in _decode_fields(raw)[1]],
    }
    return next(
        (
            decoders[field](values[-1])
            for field, values in _decode_fields(data).items()
            if field in decoders
        ),
        None,
    )


def _decode_properties(values: list[bytes]) -> dict:
    entries = [
        _decode_fields(entry) for raw in values for entry in _decode_fields(raw)[1]
    ]
    return {
        _decode_text(entry[1]): _decode_value(b"".join(entry[2]))
        for entry in entries
        if _decode_text(entry[1])
    }


def read_snapshots(archive_dir: Path) -> list[Snapshot]:
    """Return the snapshots oldest first, skipping malformed ones."""
    snapshots = []
    for row in pq.read_table(archive_dir / "topology_snapshots.parquet").to_pylist():
        try:
            parts = [
                _decode_fields(part) for part in _decode_fields(row.pop("content"))[1]
            ]
            nodes = [
                {
                    "id": _decode_text(node[4]),
                    "labels": [label.decode() for label in node[5]],
                    "properties": _decode_properties(node[3]),
                }
                for node in (_decode_fields(raw) for part in parts for raw in part[1])
            ]
            edges = [
                {
                    "source": _decode_text(edge[6]),
                    "target": _decode_text(edge[7]),
                    "type": _decode_text(edge[8]),
                }
                | {
                    "labels": [
                        _decode_text(_decode_fields(label)[1]) for label in edge[9]
                    ],
                    "properties": _decode_properties(edge[5]),
                }
                for edge in (_decode_fields(raw) for part in parts for raw in part[2])
            ]
        except (StopIteration, RuntimeError, KeyError, TypeError):
            continue
        snapshots.append(Snapshot(**row, nodes=nodes, edges=edges))
    return sorted(
        snapshots, key=lambda snapshot: (snapshot.taken_at, snapshot.snapshot_id)
    )


def get_latest_snapshots(history: list[Snapshot]) -> list[Snapshot]:
    return list({snapshot.project: snapshot for snapshot in history}.values())


def get_call_error_rates(history: list[Snapshot]) -> dict[tuple[str, str], list]:
    """Map each (source, target) service call in the latest snapshots to the ``errorRate`` values of its edges."""
    error_rates = defaultdict(list)
    for snapshot in get_latest_snapshots(history):
        for edge in snapshot.edges:
            endpoints = [snapshot.node(edge["source"]), snapshot.node(edge["target"])]
            if edge["type"] == TRAFFIC and all(
                node and SERVICE in node["labels"] for node in endpoints
            ):
                error_rates[edge["source"], edge["target"]].append(
                    edge["properties"].get("errorRate")
                )
    return error_rates


def nodes_of(edges: Edges) -> list[str]:
    return sorted({node for edge in edges for node in edge})


def compute_hop_counts(edges: Edges, origin: str) -> dict[str, int]:
    hops, frontier, distance = {}, {origin}, 0
    while frontier:
        hops |= dict.fromkeys(frontier, distance)
        frontier, distance = {
            target for source, target in edges if source in frontier
        } - hops.keys(), distance + 1
    return hops


def page_rank(edges: Edges) -> dict[str, float]:
    nodes = nodes_of(edges)
    adjacency = np.array(
        [[(source, target) in edges for source in nodes] for target in nodes], float
    )
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def cycles(edges: Edges) -> list[tuple[str, str, int]]:
    reachable = {node: compute_hop_counts(edges, node) for node in nodes_of(edges)}
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return [
        (node, min(scc), len(scc))
        for node, scc in components.items()
        if len(scc) > 1 or (node, node) in edges
    ]
