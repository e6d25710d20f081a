"""NumPy views of Arrow string columns, for vectorized batch processing instead of per-word loops.

Ragged arrays are stored as a flat array plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a slice's temporary arrays to fit in the CPU cache.
SLICE_BYTES = 256 * 1024

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_buckets(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    return ((hashes * GOLDEN_RATIO_64) >> (64 - num_bits)).view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.add.reduceat(values, offsets[:-1][non_empty], axis=-1, dtype=dtype)
    result = np.zeros((*values.shape[:-1], len(non_empty)), sums.dtype)
    result[..., non_empty] = sums
    return result


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting every occurrence of each duplicated value."""
    sorted_values = np.sort(values)
    duplicates = sorted_values[~run_start_mask(sorted_values)]
    if not len(duplicates):
        return np.zeros(len(values), bool)
    return (
        duplicates[np.minimum(np.searchsorted(duplicates, values), len(duplicates) - 1)]
        == values
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` values, in O(log width) doubling passes."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    hashes = values.astype(np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        multiplier = mix64(np.array([current_width]))[0] | np.uint64(1)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        current_width += step
    return hashes


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and per-row offsets of the sliding windows of ``width`` that fit within one row."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return expand_ranges(offsets[:-1], counts), counts_to_offsets(counts)


def local_components(num_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each vertex with the lowest id in its connected component, given undirected edges ``(src[i], dst[i])``."""
    labels = np.arange(num_vertices)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose ``sizes`` total at most ``max_size``. Oversized rows get their own."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def slice_by_text_bytes(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly ``max_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_text_bytes(batch["text"], max_bytes)
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`split_batches`, but split points depend only on the rows, not on the input batch boundaries."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        *complete, remainder = split_batches(
            [pa.concat_batches([*pending, batch]) if pending else batch], max_bytes
        )
        yield from complete
        pending = [remainder]
    yield from pending


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by an integer ``key`` so no group spans batches. Yield each batch with its group offsets."""
    pending: list[pa.RecordBatch] = []

    def flush() -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(pending)
        pending.clear()
        return combined, run_offsets(combined[key].to_numpy())

    for batch in filter(len, batches):
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            pending.append(batch[:last_group_start])
            yield flush()
        pending.append(batch[last_group_start:])
    if pending:
        yield flush()


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts, with per-text ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """The UTF-8 byte buffer and row offsets of a column without nulls."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def column(self, large_type: pa.DataType) -> pa.Array:
        """Convert to an Arrow ``large_string`` or ``large_binary`` array. This is the inverse of :meth:`of`."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(large_type, len(self.offsets) - 1, buffers)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(
            self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32),
            self.offsets,
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace (space, tab, LF, VT, FF or CR)."""
        return (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Split into words, the maximal runs of bytes selected by ``word_mask`` (default: :meth:`in_word`)."""
        word_mask = self.in_word() if word_mask is None else word_mask
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        return Words(
            starts,
            np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def hashes(self, words: Words) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        counts = (words.ends - words.starts + 7) >> 3
        offsets = counts_to_offsets(counts)
        positions = np.repeat(words.starts - 8 * offsets[:-1], counts) + np.arange(
            0, 8 * offsets[-1], 8
        )
        remaining = (np.repeat(words.ends, counts) - positions).view(np.uint64)
        chunks = uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8))
        prefix_sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(mix64(chunks ^ (remaining * GOLDEN_RATIO_64))),
            ]
        )
        return np.diff(prefix_sums[offsets])

    def starts_character(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the Unicode code points and their per-text offsets."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        return code_points, counts_to_offsets(
            row_sums(self.starts_character(), self.offsets, np.int64)
        )


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat Arrow array of words and per-text offsets."""
    chunks, counts = [], []
    for row_slice in slice_by_text_bytes(column):
        texts = Texts.of(column[row_slice])
        word_mask = texts.in_word()
        words = texts.words(word_mask)
        byte_offsets = pa.py_buffer(
            counts_to_offsets(words.ends - words.starts).astype(np.int32)
        )
        chunks.append(
            pa.StringArray.from_buffers(
                len(words.starts), byte_offsets, pa.py_buffer(texts.data[word_mask])
            )
        )
        counts.append(np.diff(words.offsets))
    return pa.concat_arrays(chunks), counts_to_offsets(np.concatenate(counts))
