"""Sort-based reference implementation of the Merkle manifest in plain Python."""

import hashlib
from collections import defaultdict

from signalyard.llm.manifest import DOCUMENT_FIELDS


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row.get(field) for field in DOCUMENT_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def fold(node_hash: str, proof: list[dict]) -> str:
    for step in proof:
        node_hash = digest(step["before"], node_hash, step["after"])
    return node_hash


def _build_tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[dict]]]:
    nodes, proofs, stride = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            parent, offset = divmod(leaf_index // stride, fan_out)
            proof.append(
                {
                    "before": "".join(groups[parent][:offset]),
                    "after": "".join(groups[parent][offset + 1 :]),
                }
            )
        nodes, stride = [digest(*siblings) for siblings in groups], stride * fan_out
    return nodes[0], proofs


def build_expected_manifest(rows: list[dict], fan_out: int = 3) -> list[dict]:
    by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0, leaf_of(row))
    ):
        by_source[row.get("source")].append(row)
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        _build_tree(list(map(leaf_of, by_source[source])), fan_out)
        for source in sources
    ]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        {
            "doc_id": row["doc_id"],
            "source": source,
            "rank": rank,
            "leaf": leaf_of(row),
            "subroot": subroot,
        }
        | {"root": root, "proof": proofs[rank] + subroot_proof}
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs, strict=True
        )
        for rank, row in enumerate(by_source[source])
    ]
