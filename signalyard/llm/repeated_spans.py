"""Exact substring deduplication across a corpus, using a sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* is its minimizer (the n-gram with the smallest hash), so
equal windows have their anchors at the same offset. Only suffixes at anchors are sorted, about one in 85 by default,
each with as much context on either side as its windows cover. Two windows are equal if their anchors share enough bytes
to the right, which the sort reveals, and to the left. Matching compares bytes, never hashes.

The sort is a distributed merge sort. Tasks sort their suffixes locally and shuffle them as front-coded runs. Suffixes
that start with the same n-gram belong to the same *bucket*, whose runs are merged with a loser tree. With very many
buckets the shuffle takes several stages, to avoid producing small runs.

Two measures limit skew from frequent passages. Duplicates within a run are resolved locally, and only one copy of the
suffix is shuffled. If sampling shows that a bucket is skewed by many distinct contexts, its windows are re-anchored
with a longer n-gram, and ultimately with the whole window.

The contents of a run depend on row order, so every task sorts its input and batches it by content alone. A retried
task therefore emits identical shuffle blocks, and Spark can safely mix the outputs of different attempts.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate, select
from signalyard.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    run_start_mask,
    expand_ranges,
    mix64,
    rebatch_by_size,
    duplicate_mask,
    run_offsets,
    slice_by_size,
    split_batches,
    rebatch_by_key,
    window_hashes,
    window_starts,
)
from signalyard.llm.frames import (
    Columns,
    document_key,
    join_lookup,
    map_batches,
    materialize_for_join,
    total_text_bytes,
    deterministic_uniform,
    text_or_empty,
)
from signalyard.llm.suffix_runs import (
    SuffixEntry,
    common_prefix,
    decode_run,
    encode_run,
    merge_runs,
)
from signalyard.workspace import write_and_measure

_RUN_TEXT_BYTES = 32 * 1024 * 1024
_SUFFIXES_PER_RUN = 1 << 19
_MATCH_BATCH_SIZE = 1 << 15

_SAMPLE_SHARE = 1 / 16
_OVERFULL_FACTOR = 3
_MAX_SKEWED_BUCKETS = 20_000

_LOCATION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i8"), ("anchor", "<i4"), ("bucket", "<i4")]
)
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("end", "<i4")]
)

# A shuffle block holds either an encoded run or, if ``settled``, resolved spans that are passed through unchanged.
_SHUFFLE_BLOCK_SCHEMA = "destination BIGINT, settled BOOLEAN, parcel BINARY"


def find_repeated_spans(
    docs: DataFrame,
    *,
    min_bytes: int = 200,
    bucket_text_bytes: int = 8 * 1024 * 1024,
    fan_out: int = 8192,
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte ranges covered by substrings of ``min_bytes`` that also occur elsewhere.

    Spans are sorted and have ``start`` and ``end`` offsets in UTF-8 bytes. Every occurrence is covered, including the
    first. Occurrences may overlap and may be in any row, but never cross rows; a duplicate row is fully covered if it
    is long enough. Null texts and texts shorter than ``min_bytes`` have no spans. IDs may be null or duplicated. Each
    input row is returned once, and any existing ``repeated_spans`` column is replaced.

    Each bucket holds the suffixes of about ``bucket_text_bytes`` of text. Each task sends runs to at most ``fan_out``
    destinations.
    """
    if not 2 <= min_bytes < 1 << 16 or fan_out < 2:
        raise ValueError(
            "min_bytes must lie between 2 and 65535, and fan_out be at least 2"
        )
    # Identical texts have identical spans, so null IDs can safely share any placeholder.
    join_key = document_key() | {
        "doc_id": F.coalesce(document_key()["doc_id"], F.lit(0))
    }
    texts = docs.select(
        *(column.alias(name) for name, column in join_key.items()),
        text_or_empty().alias("text"),
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        math.ceil(total_text_bytes(texts) / bucket_text_bytes), n_partitions
    )
    anchoring = _avoid_overfull_buckets(texts, _AnchorSelector(min_bytes, n_buckets))

    # Number of consecutive buckets that a run covers in each shuffle stage.
    widths = [1]
    while widths[0] * fan_out < n_buckets:
        widths.insert(0, widths[0] * fan_out)

    def repartition_by_destination(blocks: DataFrame) -> DataFrame:
        return blocks.repartitionById(n_buckets, F.col("destination").cast("int"))

    blocks = _sent(
        texts,
        list(join_key),
        partial(_sort_locally, anchoring=anchoring, width=widths[0]),
    )
    for width in widths[1:]:
        blocks = _sent(
            repartition_by_destination(blocks),
            blocks.columns,
            partial(_merge_and_repartition, width=width),
        )
    sorted_blocks = repartition_by_destination(blocks).sortWithinPartitions(
        "destination"
    )
    schema = "doc_id BIGINT, text_hash BIGINT, start INT, end INT"
    partial_spans = map_batches(
        sorted_blocks, partial(_merge_and_match, anchoring=anchoring), schema
    )

    docs_with_spans = join_lookup(
        docs, materialize_for_join(_merge_document_spans(partial_spans)), **join_key
    )
    return docs_with_spans.withColumn(
        "repeated_spans", F.coalesce("repeated_spans", F.array())
    )


def remove_repeated_spans(docs: DataFrame, **options: int) -> DataFrame:
    """Run :func:`find_repeated_spans` and add ``kept_bytes``: each text with its repeated spans removed.

    A span boundary may split a multibyte character. Use ``make_valid_utf8(string(kept_bytes))`` to get valid text.
    """
    spans = F.col("repeated_spans")
    text_bytes = text_or_empty().cast("binary")
    gaps = F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], F.octet_length(text_bytes)),
        lambda start, end: F.substr(text_bytes, start + 1, end - start).cast("string"),
    )
    return find_repeated_spans(docs, **options).withColumn(
        "kept_bytes", F.array_join(gaps, "").cast("binary")
    )


@dataclass(frozen=True)
class _AnchorSelector:
    """Assigns an anchor and a bucket to each window. Each n-gram length has its own range of ``n_buckets`` buckets."""

    window: int
    n_buckets: int
    overfull: list[int] = field(default_factory=list)

    @property
    def grams(self) -> tuple[int, int, int]:
        return max(self.window // 6, 1), self.window - self.window // 6, self.window

    def anchors(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield arrays of (bucket, start, anchor, end) rows; the windows within ``[start, end)`` share that anchor."""
        for rows in slice_by_size(np.diff(texts.offsets), 1 << 16):
            base = texts.offsets[rows.start]
            data = texts.data[base : texts.offsets[rows.stop]]
            windows, _ = window_starts(
                texts.offsets[rows.start : rows.stop + 1] - base, self.window
            )
            for level, ngram_size in enumerate(self.grams):
                if not len(windows):
                    break
                # Pack the position into the low 32 bits so that ties resolve to the leftmost n-gram.
                hashes = window_hashes(data, ngram_size) * GOLDEN_RATIO_64
                ranks = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
                    len(hashes), dtype=np.uint64
                )
                minimizers = _sliding_minimum(ranks, self.window - ngram_size + 1)[
                    windows
                ]
                run_bounds = run_offsets(minimizers, windows - np.arange(len(windows)))
                start = windows[run_bounds[:-1]]
                counts = np.diff(run_bounds)
                anchor = minimizers[run_bounds[:-1]].astype(np.uint32).astype(np.int64)
                bucket = level * self.n_buckets + (
                    mix64(hashes[anchor]) % self.n_buckets
                ).astype(np.int64)
                is_skewed = np.isin(bucket, self.overfull)
                yield np.stack(
                    [
                        bucket,
                        base + start,
                        base + anchor,
                        base + start + counts - 1 + self.window,
                    ]
                ).T[~is_skewed]
                windows = expand_ranges(start[is_skewed], counts[is_skewed])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _avoid_overfull_buckets(
    texts: DataFrame, anchoring: _AnchorSelector
) -> _AnchorSelector:
    """Return a selector that re-anchors the buckets skewed in a sample. This affects load balance, never the result."""
    sample = texts.where(
        deterministic_uniform("doc_id", "text_hash", seed=0) < _SAMPLE_SHARE
    )
    threshold = None
    for level in range(len(anchoring.grams) - 1):
        counts, metrics = write_and_measure(
            _count_suffixes_per_bucket(sample, anchoring, level), total="nvl(sum(n), 0)"
        )
        threshold = threshold or _OVERFULL_FACTOR * max(
            metrics.total / anchoring.n_buckets, 1 / _SAMPLE_SHARE
        )
        skewed_buckets = (
            counts.where(F.col("n") > threshold)
            .orderBy(F.desc("n"))
            .limit(_MAX_SKEWED_BUCKETS)
            .collect()
        )
        if not skewed_buckets:
            break
        anchoring = replace(
            anchoring,
            overfull=anchoring.overfull + [row.bucket for row in skewed_buckets],
        )
    return anchoring


def _count_suffixes_per_bucket(
    texts: DataFrame, anchoring: _AnchorSelector, level: int
) -> DataFrame:
    """Count the suffixes per bucket at one n-gram level, excluding duplicates that a task resolves locally."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, _RUN_TEXT_BYTES // 8):
            batch_texts = Texts.of(batch["text"])
            data, contexts = batch_texts.data.tobytes(), set()
            for anchors in anchoring.anchors(batch_texts):
                anchors = anchors[anchors[:, 0] // anchoring.n_buckets == level]
                contexts.update(
                    (bucket, hash(data[start:end]))
                    for bucket, start, _, end in anchors.tolist()
                )
            yield np.unique(
                np.array([bucket for bucket, _ in contexts], np.int64),
                return_counts=True,
            )

    return aggregate(
        map_batches(texts, count_partition, "bucket BIGINT, n BIGINT"),
        ["bucket"],
        n="sum(n)",
    )


def _sent(
    rows: DataFrame, order: list[str], task: Callable[..., Iterator[Columns]]
) -> DataFrame:
    """Sort each partition and map it to shuffle blocks with ``task``. Rows that tie on ``order`` must be identical."""
    return map_batches(rows.sortWithinPartitions(*order), task, _SHUFFLE_BLOCK_SCHEMA)


def _sort_locally(
    batches: Iterator[pa.RecordBatch], anchoring: _AnchorSelector, width: int
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, _RUN_TEXT_BYTES):
        texts = Texts.of(batch["text"])
        data = texts.data.tobytes()
        for anchors in _rebatch_arrays(anchoring.anchors(texts), _SUFFIXES_PER_RUN):
            anchors = anchors[np.argsort(anchors[:, 0] // width, kind="stable")]
            rows = np.searchsorted(texts.offsets, anchors[:, 2], "right") - 1
            keys = (batch[name].to_numpy()[rows] for name in ("doc_id", "text_hash"))
            locations = np.rec.fromarrays(
                [*keys, anchors[:, 2] - texts.offsets[rows], anchors[:, 0]],
                _LOCATION_DTYPE,
            )
            for run_start, run_end in pairwise(run_offsets(anchors[:, 0] // width)):
                packed = (
                    locations[run_start:run_end]
                    .view(f"V{_LOCATION_DTYPE.itemsize}", np.ndarray)
                    .tolist()
                )
                entries = [
                    (data[anchor:end], 0, data[start:anchor], location)
                    for (_, start, anchor, end), location in zip(
                        anchors[run_start:run_end].tolist(), packed, strict=True
                    )
                ]
                entries.sort(key=lambda entry: entry[0])
                yield from _encode_shuffle_blocks(
                    entries, int(anchors[run_start, 0]) // width, width
                )


def _rebatch_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Rebatch arrays into chunks of ``size`` to ``2 * size`` rows. The last chunk may be smaller."""
    buffer, n_rows = [], 0
    for array in arrays:
        buffer.append(array)
        n_rows += len(array)
        if n_rows >= size:
            yield from np.array_split(np.concatenate(buffer), n_rows // size)
            buffer, n_rows = [], 0
    if n_rows:
        yield np.concatenate(buffer)


def _encode_shuffle_blocks(
    sorted_entries: Sequence[SuffixEntry], target: int, width: int
) -> Iterator[Columns]:
    """Deduplicate and front-code sorted entries for one of the ``width`` tasks in the ``target`` bucket range.

    Entries that are equal on both sides of the anchor are exact duplicates and are emitted as resolved spans. One copy
    stays in the run, which is enough to find any further match.
    """
    run = []
    resolved = []
    prev_suffix = b""
    seen_contexts = {}
    for suffix, _, context, location in sorted_entries:
        entry = (suffix, common_prefix(prev_suffix, suffix), context, location)
        if suffix != prev_suffix:
            prev_suffix, seen_contexts = suffix, {}
        if context not in seen_contexts:
            seen_contexts[context] = [entry]
            run.append(entry)
        else:
            resolved += [entry, *seen_contexts[context]]
            seen_contexts[context] = []
    salt = int.from_bytes(hashlib.blake2b(run[0][3], digest_size=3).digest())
    yield [target * width + salt % width], [False], [encode_run(run)]
    if resolved:
        suffixes, _, contexts, locations = zip(*resolved, strict=True)
        yield [salt], [True], [
            _merge_overlapping_spans(
                _build_spans(locations, _lengths(contexts), _lengths(suffixes))
            ).tobytes()
        ]


def _read_shuffle_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[bytes], Iterator[SuffixEntry]]]:
    """Yield each destination with its blocks of resolved spans and its merged runs."""
    for batch, bounds in rebatch_by_key(batches, "destination"):
        for start, end in pairwise(bounds):
            rows = batch[start:end].to_pylist()
            runs = [decode_run(row["parcel"]) for row in rows if not row["settled"]]
            yield rows[0]["destination"], [
                row["parcel"] for row in rows if row["settled"]
            ], merge_runs(runs)


def _merge_and_repartition(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    """Merge the runs of a wide bucket range and split the result into runs for ranges of ``width`` buckets."""
    for destination, resolved_blocks, merged_entries in _read_shuffle_blocks(batches):
        yield [destination] * len(resolved_blocks), [True] * len(
            resolved_blocks
        ), resolved_blocks
        entries_by_target = defaultdict(list)
        for entry in merged_entries:
            entries_by_target[int.from_bytes(entry[3][-4:], "little") // width].append(
                entry
            )
        for target, entries in entries_by_target.items():
            yield from _encode_shuffle_blocks(entries, target, width)


def _merge_and_match(
    batches: Iterator[pa.RecordBatch], anchoring: _AnchorSelector
) -> Iterator[Columns]:
    for destination, resolved_blocks, merged_entries in _read_shuffle_blocks(batches):
        ngram_size = anchoring.grams[
            min(destination // anchoring.n_buckets, len(anchoring.grams) - 1)
        ]
        matches = [
            _find_matching_windows(batch, ngram_size, anchoring.window)
            for batch in _batch_shared_gram_entries(merged_entries, ngram_size)
        ]
        spans = np.concatenate(
            [np.frombuffer(b"".join(resolved_blocks), _SPAN_DTYPE), *matches]
        )
        yield [np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names]


def _batch_shared_gram_entries(
    merged_entries: Iterator[SuffixEntry], ngram_size: int
) -> Iterator[list[SuffixEntry]]:
    """Yield batches of the entries that share their leading n-gram with a neighbour, never splitting a group."""
    batch, group_head = [], None
    for entry in merged_entries:
        if entry[1] < ngram_size:
            group_head = entry
            if len(batch) >= _MATCH_BATCH_SIZE:
                yield batch
                batch = []
        else:
            batch += [group_head, entry] if group_head else [entry]
            group_head = None
    if batch:
        yield batch


def _find_matching_windows(
    entries: Sequence[SuffixEntry], ngram_size: int, window: int
) -> np.ndarray:
    """Return one span per matching entry, from its first repeated window to its last. These windows all overlap.

    Strings that share a prefix are adjacent when sorted. Windows starting ``offset`` bytes before their anchors are
    therefore equal if their suffixes fall in one contiguous group with a sufficient longest common prefix (LCP), and
    their reversed contexts do too.
    """
    suffixes, right_lcp, contexts, locations = zip(*entries, strict=True)
    reversed_contexts = [context[::-1] for context in contexts]
    order = sorted(range(len(entries)), key=reversed_contexts.__getitem__)
    left_lcp = np.array(
        [
            0,
            *(
                common_prefix(reversed_contexts[i], reversed_contexts[j])
                for i, j in pairwise(order)
            ),
        ]
    )
    right_lcp = np.array(right_lcp)
    left_rank = np.argsort(order)
    min_offset = window - _lengths(suffixes)
    max_offset = _lengths(contexts)

    before = np.zeros(len(entries), np.int64)
    after = np.zeros(len(entries), np.int64)
    for offset in range(window - ngram_size + 1):
        eligible = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        right_group = np.cumsum(right_lcp < window - offset)
        left_group = np.cumsum(left_lcp < offset)
        matched = eligible[
            duplicate_mask(
                right_group[eligible] * (len(entries) + 1)
                + left_group[left_rank[eligible]]
            )
        ]
        before[matched], after[matched] = offset, np.maximum(
            after[matched], window - offset
        )
    return _build_spans(locations, before, after)[after > 0]


def _lengths(strings: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def _build_spans(
    places: Sequence[bytes], before: np.ndarray, after: np.ndarray
) -> np.ndarray:
    locations = np.frombuffer(b"".join(places), _LOCATION_DTYPE)
    return np.rec.fromarrays(
        [
            locations["doc_id"],
            locations["text_hash"],
            locations["anchor"] - before,
            locations["anchor"] + after,
        ],
        _SPAN_DTYPE,
    )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans from different anchors. A text of one repeated character has an anchor at every byte."""
    spans = spans[
        np.lexsort([spans[name] for name in ("start", "text_hash", "doc_id")])
    ]
    is_group_start = run_start_mask(spans["doc_id"], spans["text_hash"]) | (
        spans["start"] > np.roll(spans["end"], 1)
    )
    merged = spans[is_group_start]
    merged["end"] = spans["end"][np.roll(is_group_start, -1)]
    return merged


def _merge_document_spans(partial_spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans. A new span starts only after all earlier ones have ended."""
    bound_aggs = {
        f"{side}s": f"sort_array(collect_set(struct(start, `end`)).`{side}`)"
        for side in ("start", "end")
    }
    starts_expr = "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    ends_expr = "filter(ends, (stop, i) -> i = size(ends) - 1 OR stop < starts[i + 1])"
    spans_expr = f"zip_with({starts_expr}, {ends_expr}, (start, stop) -> named_struct('start', start, 'end', stop))"
    key_columns = list(document_key())
    return select(
        aggregate(partial_spans, key_columns, **bound_aggs),
        *key_columns,
        repeated_spans=spans_expr,
    )
