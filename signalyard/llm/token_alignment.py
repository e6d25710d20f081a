"""Align two tokenizations of a corpus for cross-tokenizer model distillation.

Two tokens are **linked** if their byte ranges overlap. Each connected component forms a **group**: the shortest span of
text that both tokenizers, called A and B, encode with whole tokens.

The corpus is tokenized once, and its tokens are never shuffled.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from signalyard.functions.sql import aggregate, extend, select
from signalyard.llm.arrays import (
    Texts,
    run_start_mask,
    expand_ranges,
    counts_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    slice_by_size,
    split_batches,
)
from signalyard.llm.frames import Columns, broadcast_limit, map_batches
from signalyard.llm.spelling import TokenizerFile, tokenize_texts
from signalyard.workspace import write_and_measure, write_table

# Repeated words are encoded only once per batch of this size.
_TEXT_BYTES_PER_BATCH = 8 * 1024 * 1024
_ID_BYTES_PER_BATCH = 256 * 1024
_BYTES_PER_PAIR = 17

_ROW_KEY_SCHEMA = "row_id BIGINT, doc_id BIGINT"
_ALIGNMENT_SCHEMA = (
    f"{_ROW_KEY_SCHEMA}, a_ids BINARY, a_opens BINARY, b_ids BINARY, b_opens BINARY"
)


def group_labels(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each token with the index of the last A token in its group, given the tokens' end byte offsets.

    Every token points to the rightmost overlapping token, which contains its last byte. The pointer chain continues
    until two tokens end at the same offset, where the A token is the root and points to itself. Pointer jumping doubles
    the distance covered on each pass, so a group of n tokens is labelled in about log2(n) passes.
    """
    n_a = len(a_ends)
    last_b_indices = np.searchsorted(b_ends, a_ends)
    a_successors = np.where(
        b_ends[last_b_indices] == a_ends, np.arange(n_a), n_a + last_b_indices
    )
    successors = np.concatenate([a_successors, np.searchsorted(a_ends, b_ends)])
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    return successors[:n_a], successors[n_a:]


@dataclass(frozen=True)
class _GroupedTokens:
    """One tokenizer's ``ids`` for a batch, with per-document ``offsets`` and a mask of group starts (``opens``)."""

    ids: np.ndarray
    offsets: np.ndarray
    opens: np.ndarray

    def group_offsets(self) -> np.ndarray:
        return np.append(np.flatnonzero(self.opens), len(self.ids))

    def n_groups(self) -> np.ndarray:
        return row_sums(self.opens, self.offsets, np.int64)


@dataclass(frozen=True)
class _Vocabulary:
    """A tokenizer's token byte lengths (``widths``). Serializes documents as token ids plus a group-start bitmask."""

    widths: np.ndarray

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if len(self.widths) <= 1 << 16 else "<u4")

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.widths.take(ids))

    def pack(self, tokens: _GroupedTokens) -> tuple[pa.Array, pa.Array]:
        counts = np.diff(tokens.offsets)
        byte_offsets = counts_to_offsets((counts + 7) >> 3)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[expand_ranges(8 * byte_offsets[:-1], counts)] = tokens.opens
        ids = Texts(
            tokens.ids.astype(self.id_type).view(np.uint8),
            tokens.offsets * self.id_type.itemsize,
        )
        return ids.column(pa.large_binary()), Texts(
            np.packbits(bits), byte_offsets
        ).column(pa.large_binary())

    def unpack(self, ids: pa.Array, group_starts: pa.Array) -> _GroupedTokens:
        packed_ids = Texts.of(ids)
        bits = Texts.of(group_starts)
        offsets = packed_ids.offsets // self.id_type.itemsize
        start_mask = np.unpackbits(bits.data).view(bool)[
            expand_ranges(8 * bits.offsets[:-1], np.diff(offsets))
        ]
        return _GroupedTokens(
            packed_ids.data.view(self.id_type).astype(np.int64), offsets, start_mask
        )


_Slices = Iterator[tuple[Columns, _GroupedTokens, _GroupedTokens]]


@dataclass(frozen=True)
class TokenAlignment:
    """The stored result of :func:`align_tokens`. Per-document tables start with a unique ``row_id`` and ``doc_id``."""

    stored: DataFrame
    a: _Vocabulary
    b: _Vocabulary

    def groups(self) -> DataFrame:
        """Return each document's ``groups`` in order, with their ``a_ids``, ``b_ids`` and ``end`` byte offset."""
        a_vocab = self.a

        def build_groups(slices: _Slices) -> Iterator[Columns]:
            for keys, a, b in slices:
                n_groups = a.n_groups()
                byte_offsets = np.append(0, a_vocab.ends(a.ids))
                ends = (
                    byte_offsets[a.group_offsets()[1:]]
                    - np.repeat(byte_offsets[a.offsets[:-1]], n_groups)
                    - len(" ")
                )
                ids = [
                    pa.LargeListArray.from_arrays(tokens.group_offsets(), tokens.ids)
                    for tokens in (a, b)
                ]
                groups = pa.StructArray.from_arrays(
                    [*ids, pa.array(ends)], ["a_ids", "b_ids", "end"]
                )
                yield *keys, pa.LargeListArray.from_arrays(
                    counts_to_offsets(n_groups), groups
                )

        return self._scan(
            build_groups,
            f"{_ROW_KEY_SCHEMA}, groups ARRAY<STRUCT<a_ids: ARRAY<INT>, b_ids: ARRAY<INT>, end: BIGINT>>",
        )

    def checksums(self) -> DataFrame:
        """Return ``n_a``, ``n_b``, ``n_groups`` and ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3``; '' if no tokens)."""
        vocab_size = max(len(self.a.widths), len(self.b.widths))

        def compute_checksums(slices: _Slices) -> Iterator[Columns]:
            id_strings = pa.array(
                [f"{token_id}{sep}" for sep in ",|;" for token_id in range(vocab_size)],
                pa.large_string(),
            )
            for keys, a, b in slices:
                a_offsets = a.group_offsets()
                b_offsets = b.group_offsets()
                group_starts = a_offsets + b_offsets
                b_starts = a_offsets[1:] + b_offsets[:-1]
                indices = np.empty(group_starts[-1], np.int64)
                indices[expand_ranges(group_starts[:-1], np.diff(a_offsets))] = a.ids
                indices[expand_ranges(b_starts, np.diff(b_offsets))] = b.ids
                indices[b_starts - 1] += vocab_size
                indices[group_starts[1:] - 1] += 2 * vocab_size
                serialized = Texts.of(id_strings.take(indices))
                texts = np.split(
                    serialized.data, serialized.offsets[a.offsets + b.offsets][1:-1]
                )
                digests = [
                    hashlib.sha256(text[:-1]).hexdigest() if len(text) else ""
                    for text in texts
                ]
                yield *keys, np.diff(a.offsets), np.diff(
                    b.offsets
                ), a.n_groups(), digests

        return self._scan(
            compute_checksums,
            f"{_ROW_KEY_SCHEMA}, n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups_sha256 STRING",
        )

    def pair_counts(self) -> DataFrame:
        """Count the ``documents`` linking each ``a_id`` and ``b_id``. ``is_best`` flags the highest count per A id."""
        vocabs = self.a, self.b

        def count_documents(slices: _Slices) -> Iterator[Columns]:
            for _, a, b in slices:
                pairs, _, _ = _count_linked_pairs(a, b, *vocabs)
                offsets = run_offsets(pairs)
                yield *np.divmod(pairs[offsets[:-1]], len(vocabs[1].widths)), np.diff(
                    offsets
                )

        partial_counts = self._scan(
            count_documents, "a_id INT, b_id INT, documents BIGINT"
        )
        counts = aggregate(partial_counts, ["a_id", "b_id"], documents="sum(documents)")
        return extend(
            counts, is_best="documents = max(documents) OVER (PARTITION BY a_id)"
        )

    def link_support(self) -> DataFrame:
        """Score each document's links against :meth:`pair_counts`, returning ``n_links``, ``n_best`` and ``count_sum``.

        The most frequent pairs, up to the broadcast limit, are broadcast for a map-side lookup. The remaining pairs go
        through a shuffle join, and are rare enough not to cause skew.
        """
        pair_key_expr = f"bigint(a_id) * {len(self.b.widths)} + b_id"
        keyed_counts = select(
            self.pair_counts(), "documents", "is_best", pair=pair_key_expr
        )
        counts, metrics = write_and_measure(keyed_counts, n="count(*)")
        capacity = broadcast_limit(counts.sparkSession) // _BYTES_PER_PAIR
        frequent = (
            (
                counts
                if metrics.n <= capacity
                else _most_frequent_pairs(counts, capacity)
            )
            .toArrow()
            .sort_by("pair")
        )
        lookup_table = [
            np.append(frequent[name].to_numpy(), 0)
            for name in ("pair", "documents", "is_best")
        ]
        broadcast_table = counts.sparkSession.sparkContext.broadcast(lookup_table)
        vocabs = (self.a, self.b)

        def compute_support(slices: _Slices) -> Iterator[Columns]:
            known_pairs, doc_counts, is_best = broadcast_table.value
            for keys, a, b in slices:
                pairs, rows, link_counts = _count_linked_pairs(a, b, *vocabs)
                indices = np.searchsorted(known_pairs[:-1], pairs)
                misses = np.flatnonzero(
                    (indices == len(known_pairs) - 1) | (known_pairs[indices] != pairs)
                )
                indices[misses] = -1
                sums = np.zeros((3, len(keys[0])), np.int64)
                for total, weight in zip(
                    sums, (1, is_best[indices], doc_counts[indices]), strict=True
                ):
                    np.add.at(total, rows, link_counts * weight)
                misses = misses[np.argsort(rows[misses])]
                rare_pairs = pa.StructArray.from_arrays(
                    [pairs[misses], link_counts[misses]], ["pair", "links"]
                )
                offsets = np.searchsorted(rows[misses], np.arange(len(a.offsets)))
                yield *keys, *sums, pa.LargeListArray.from_arrays(offsets, rare_pairs)

        totals_schema = "n_links BIGINT, n_best BIGINT, count_sum BIGINT"
        support = self._scan(
            compute_support,
            f"{_ROW_KEY_SCHEMA}, {totals_schema}, rare ARRAY<STRUCT<pair: BIGINT, links: BIGINT>>",
        )
        return (
            support.drop("rare")
            if metrics.n <= capacity
            else _with_rare_pairs(write_table(support), counts)
        )

    def _scan(
        self, map_func: Callable[[_Slices], Iterable[Columns]], schema: str
    ) -> DataFrame:
        a_vocab, b_vocab = self.a, self.b

        def unpack_slices(batches: Iterator[pa.RecordBatch]) -> _Slices:
            for batch in batches:
                for rows in slice_by_size(
                    pc.binary_length(batch["a_ids"]).to_numpy(), _ID_BYTES_PER_BATCH
                ):
                    *keys, a_ids, a_opens, b_ids, b_opens = batch[rows].columns
                    yield keys, a_vocab.unpack(a_ids, a_opens), b_vocab.unpack(
                        b_ids, b_opens
                    )

        return map_batches(
            self.stored, lambda batches: map_func(unpack_slices(batches)), schema
        )


def align_tokens(
    docs: DataFrame, a_file: str | Path, b_file: str | Path
) -> TokenAlignment:
    """Encode each full text with a leading space using both tokenizers, and write the groups to the shared folder.

    Each file is either a byte-level ``tokenizers`` ``.json`` or a SentencePiece model that adds the space itself.
    No special tokens are added, and special token strings in the input are treated as plain text. A text has no tokens
    on either side if it is null, empty or invalid UTF-8, or if either tokenizer does not round-trip its bytes. Every
    row is a document, including duplicates and rows with a null id. Other columns are ignored, and empty input produces
    empty results.
    """
    files = TokenizerFile.read(a_file), TokenizerFile.read(b_file)
    a_vocab, b_vocab = (_Vocabulary(file.load().widths) for file in files)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizers = []
        for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
            tokenizers = tokenizers or [file.load() for file in files]
            for rows, (a, b) in tokenize_texts(tokenizers, batch["text"]):
                a_labels, b_labels = group_labels(
                    a_vocab.ends(a.ids), b_vocab.ends(b.ids)
                )
                yield (
                    batch["doc_id"][rows],
                    *a_vocab.pack(
                        _GroupedTokens(a.ids, a.offsets, run_start_mask(a_labels))
                    ),
                    *b_vocab.pack(
                        _GroupedTokens(b.ids, b.offsets, run_start_mask(b_labels))
                    ),
                )

    prefixed_text_expr = "IF(text <> '' AND is_valid_utf8(text), concat(' ', text), '')"
    texts = extend(
        select(docs, doc_id="bigint(doc_id)", text="string(text)"),
        text=prefixed_text_expr,
    )
    aligned = map_batches(texts, align_batches, _ALIGNMENT_SCHEMA.partition(", ")[2])
    return TokenAlignment(
        write_table(aligned.selectExpr("monotonically_increasing_id() AS row_id", "*")),
        a_vocab,
        b_vocab,
    )


def _count_linked_pairs(
    a: _GroupedTokens, b: _GroupedTokens, a_vocab: _Vocabulary, b_vocab: _Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return the pair key, row index and link count of each distinct linked id pair per document, sorted by pair."""
    a_ends = a_vocab.ends(a.ids)
    b_ends = b_vocab.ends(b.ids)
    last_b_indices = np.searchsorted(b_ends, a_ends)
    # Within a group, an A token starts in the B token in which its predecessor ended.
    counts = np.diff(last_b_indices, prepend=-1) + ~a.opens
    n_rows = len(a.offsets) - 1
    a_keys = a.ids * (len(b_vocab.widths) * n_rows) + offsets_to_row_indices(a.offsets)
    keys = np.sort(
        np.repeat(a_keys, counts)
        + b.ids[expand_ranges(last_b_indices - counts + 1, counts)] * n_rows
    )
    offsets = run_offsets(keys)
    return *np.divmod(keys[offsets[:-1]], n_rows), np.diff(offsets)


def _most_frequent_pairs(counts: DataFrame, capacity: int) -> DataFrame:
    """Return the pairs whose count exceeds a power-of-two threshold, chosen to keep at most ``capacity`` pairs."""
    magnitude_expr = "int(ceil(log2(documents)))"
    histogram = aggregate(
        select(counts, magnitude=magnitude_expr), ["magnitude"], pairs="count(*)"
    ).collect()
    for row in sorted(histogram, reverse=True):
        if (capacity := capacity - row.pairs) < 0:
            return counts.where(f"{magnitude_expr} > {row.magnitude}")
    return counts


def _with_rare_pairs(support: DataFrame, counts: DataFrame) -> DataFrame:
    rare_pairs = support.selectExpr("row_id", "doc_id", "inline(rare)").join(
        counts.hint("merge"), "pair"
    )
    increments = {
        "n_links": "0L",
        "n_best": "IF(is_best, links, 0)",
        "count_sum": "links * documents",
    }
    partial_sums = support.drop("rare").unionByName(
        select(rare_pairs, "row_id", "doc_id", **increments)
    )
    return aggregate(
        partial_sums,
        ["row_id", "doc_id"],
        **{name: f"sum({name})" for name in increments},
    )
