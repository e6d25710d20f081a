"""Find exact or approximate matches of benchmark passages in documents.

By the q-gram lemma, a passage of ``n`` characters that occurs with at most ``e`` edits shares at least
``n + 1 - q * (e + 1)`` q-grams with the text, all on ``e + 1`` adjacent diagonals. Shared q-grams are counted in
overlapping diagonal bands, and only bands that reach the bound are aligned. The filter has no false negatives. See
Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length", 2006.

The benchmark is indexed in blocks of bounded size. Documents are scanned once, without a shuffle, against every block.
"""

import math
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate
from signalyard.llm.arrays import (
    SLICE_BYTES,
    run_start_mask,
    expand_ranges,
    hash_buckets,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    slice_by_size,
    split_batches,
    window_hashes,
)
from signalyard.llm.frames import (
    Columns,
    document_key,
    select_keyed_texts,
    join_lookup,
    map_batches,
    materialize_for_join,
)
from signalyard.storage import Folder, arrow_location
from signalyard.workspace import new_folder, write_table

_SPACE = ord(" ")
_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_PER_BATCH = 1 << 14

# Bytes of text a task processes in each sequential pass over the stored index blocks.
_TEXT_BYTES_PER_PASS = 8 * 1024 * 1024

# Start of the Thai block. Scripts below this code point separate words with spaces.
_UNSPACED_SCRIPTS_START = 0x0E00

_LEAK_SCHEMA = """doc_id BIGINT, text_hash BIGINT, item_id BIGINT, start BIGINT, end BIGINT,
    item_share DOUBLE, edits BIGINT"""


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for a leak. Matching ignores case and collapses each run of non-alphanumeric characters to one space.

    Items are split into passages of ``passage_chars``, one every ``stride`` characters and one at the very end, so any
    copied span of ``passage_chars + stride`` characters contains a full passage. A passage matches with up to
    ``error_rate`` edits per character. A shorter item is a single passage, searched with shorter q-grams where the
    lemma requires it. An item of fewer than ``q`` characters does not match inside a longer word. Only items with no
    letters or digits are ignored, unless ``min_item_chars`` is raised.
    """

    passage_chars: int = 64
    stride: int = 16
    error_rate: float = 0.08
    q: int = 8
    min_item_chars: int = 1

    def __post_init__(self) -> None:
        if min(self.stride, self.q, self.min_item_chars) < 1 or self.error_rate < 0:
            raise ValueError(
                "stride, q and min_item_chars must be positive, and error_rate must not be negative"
            )
        if self.gram(self.passage_chars) < self.q:
            raise ValueError("a match might share no q-gram; lower q or error_rate")

    def edit_budget(self, n_chars: np.ndarray | int) -> np.ndarray:
        return np.floor(self.error_rate * n_chars + 1e-9).astype(np.int64)

    def gram(self, n_chars: np.ndarray | int) -> np.ndarray:
        """Return the largest gram size, up to ``q``, at which a passage of this length shares one with every match."""
        return np.minimum(n_chars // (self.edit_budget(n_chars) + 1), self.q)

    def least_shared(self, n_chars: np.ndarray) -> np.ndarray:
        return n_chars + 1 - self.gram(n_chars) * (self.edit_budget(n_chars) + 1)

    @property
    def reach(self) -> int:
        """Upper bound on the length of a match."""
        return self.passage_chars + self.diagonals

    @property
    def diagonals(self) -> int:
        """Maximum number of diagonals a match can span. Bands start this far apart and are twice as wide."""
        return int(self.edit_budget(self.passage_chars)) + 1


DEFAULT_MATCH_SETTINGS = MatchSettings()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
    *,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row per document row and benchmark item (``item_id``, ``text``) that share a matching passage.

    ``start`` and ``end`` bound the matches in the original text, in code points, accurate to within the edit distance.
    ``item_share`` is the fraction of the item's passages found and ``edits`` is the smallest edit distance. A task
    holds the index for about ``block_chars`` benchmark characters at a time. Null and duplicate items are ignored.
    """
    items_df = (
        benchmark.where("text IS NOT NULL")
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    n_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars
    )
    matcher = Matcher(settings)
    if n_blocks > 1:
        load_blocks, pass_bytes = (
            _write_index_blocks(items_df.repartition(n_blocks), matcher),
            _TEXT_BYTES_PER_PASS,
        )
    else:
        single_block = _build_index_block(items_df.toArrow(), matcher)
        load_blocks, pass_bytes = lambda: [single_block], SLICE_BYTES

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, pass_bytes):
            slices = [
                (rows, matcher.fold(rows["text"].to_pylist()))
                for rows in split_batches([batch])
            ]
            for item_ids, indexes in load_blocks():
                for (rows, texts), index in product(slices, indexes):
                    row, item, *match_stats = index.search(texts)
                    if len(row):
                        yield rows["doc_id"].take(row), rows["text_hash"].take(
                            row
                        ), item_ids.take(item), *match_stats

    return write_table(
        map_batches(select_keyed_texts(docs), scan_partition, _LEAK_SCHEMA)
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = DEFAULT_MATCH_SETTINGS,
) -> DataFrame:
    """Add ``contaminated``, ``n_leaked_items``, and the best ``leaked_share`` and ``leak_edits`` of :func:`find_leaks`.

    Clean documents, including null or empty texts, get false, 0, 0 and null; with an empty benchmark all are clean.
    Texts are never truncated. Every row is returned exactly once and evaluated on its own text, even if its id is
    null or duplicated. Existing columns with the same names are overwritten.
    """
    leak_stats_df = aggregate(
        find_leaks(docs, benchmark, settings),
        list(document_key()),
        n_leaked_items="count(DISTINCT struct(item_id))",
        leaked_share="max(item_share)",
        leak_edits="min(edits)",
    )
    joined_df = join_lookup(docs, materialize_for_join(leak_stats_df), **document_key())
    filled_df = joined_df.withColumns(
        {
            name: F.coalesce(name, F.lit(0))
            for name in ("n_leaked_items", "leaked_share")
        }
    )
    return filled_df.withColumn("contaminated", F.col("n_leaked_items") > 0)


@dataclass(frozen=True)
class NormalizedTexts:
    """Concatenated normalized texts, with each character's original position and each text's start and end offsets.

    Texts are separated by more zeros than any alignment can skip within its edit budget.
    """

    chars: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def spaced(self) -> np.ndarray:
        """Return the characters with spaces in place of the zero padding, so every word has a space on both sides."""
        return np.maximum(self.chars, _SPACE)

    def unrepeated(self, window_size: int) -> np.ndarray:
        """Return a mask covering the first and last occurrence in each text of every ``window_size`` substring."""
        positions = np.arange(len(self.chars))
        hashes = window_hashes(np.pad(self.chars, (0, window_size - 1)), window_size)
        hashes ^= mix64(np.searchsorted(self.ends, positions, "right"))
        order = np.argsort(hashes, kind="stable")
        runs = run_offsets(hashes[order])
        window_starts = np.full(len(positions), -window_size)
        first_and_last = order[np.concatenate([runs[:-1], runs[1:] - 1])]
        window_starts[first_and_last] = first_and_last
        return positions - np.maximum.accumulate(window_starts) < window_size


class Matcher:
    """Normalizes texts and indexes benchmark items for matching."""

    def __init__(self, settings: MatchSettings):
        self.matching = settings
        self.folding = _case_folding_table()

    def fold(self, texts: Sequence[str]) -> NormalizedTexts:
        gap_size = self.matching.diagonals + 1
        joined = ("\0" * gap_size).join(["", *texts, ""])
        chars = self.folding.take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
        )
        gap_offsets = counts_to_offsets(
            np.array([gap_size + len(text) for text in texts], np.int64)
        )
        chars[gap_offsets[:, None] + np.arange(gap_size)] = 0
        origins = np.flatnonzero((chars != _SPACE) | (np.roll(chars, 1) != _SPACE))
        bounds = np.searchsorted(origins, gap_offsets)
        return NormalizedTexts(
            chars[origins], origins, bounds[:-1] + gap_size, bounds[1:]
        )

    def index(self, items: Sequence[str]) -> list["PassageIndex"]:
        """Build one index per q-gram size, with separate indexes for items that only match as whole words."""
        settings = self.matching
        normalized = self.fold(items)
        starts = normalized.starts + (normalized.chars[normalized.starts] == _SPACE)
        ends = normalized.ends - (normalized.chars[normalized.ends - 1] == _SPACE)
        item_indices = np.flatnonzero(ends - starts >= settings.min_item_chars)
        chars = normalized.spaced()
        starts = starts[item_indices]
        ends = ends[item_indices]
        is_word = ends - starts < settings.q
        starts -= is_word & (chars[starts] < _UNSPACED_SCRIPTS_START)
        lengths = (
            ends + (is_word & (chars[ends - 1] < _UNSPACED_SCRIPTS_START)) - starts
        )
        group_keys = (
            2 * settings.gram(np.minimum(lengths, settings.passage_chars)) + is_word
        )
        indexes = []
        for mask in (group_keys == key for key in np.unique(group_keys)):
            group_chars = chars[expand_ranges(starts[mask], lengths[mask])]
            indexes.append(
                PassageIndex(
                    group_chars,
                    lengths[mask],
                    item_indices[mask],
                    is_word[mask][0],
                    settings,
                )
            )
        return indexes


# The item ids of a block and their passage indexes.
_IndexBlock = tuple[pa.Array, list["PassageIndex"]]


def _build_index_block(items: pa.Table, matcher: Matcher) -> _IndexBlock:
    return items["item_id"].combine_chunks(), matcher.index(items["text"].to_pylist())


def _write_index_blocks(
    items: DataFrame, matcher: Matcher
) -> Callable[[], Iterable[_IndexBlock]]:
    """Index each partition in its own task and write it to shared storage. Return a loader for tasks to call."""
    uri = Folder(
        items.sparkSession, new_folder(items.sparkSession, "benchmark")
    ).create(".")

    def write_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if buffered := list(batches):
            (filesystem, folder), name = arrow_location(uri), uuid.uuid4().hex
            with filesystem.open_output_stream(f"{folder}/{name}") as sink:
                cloudpickle.dump(
                    _build_index_block(pa.Table.from_batches(buffered), matcher), sink
                )
            yield [[name]]

    file_names = [
        row.name for row in map_batches(items, write_block, "name STRING").collect()
    ]

    def load_blocks() -> Iterator[_IndexBlock]:
        filesystem, folder = arrow_location(uri)
        for name in file_names:
            with filesystem.open_input_stream(f"{folder}/{name}") as source:
                yield cloudpickle.loads(source.read())

    return load_blocks


class PassageIndex:
    """An index of the q-grams and passages of items, given as concatenated normalized ``chars`` and ``lengths``."""

    def __init__(
        self,
        chars: np.ndarray,
        lengths: np.ndarray,
        item_indices: np.ndarray,
        as_words: bool,
        settings: MatchSettings,
    ):
        self.chars = chars
        self.numbers = item_indices
        self.as_words = as_words
        self.matching = settings
        starts = counts_to_offsets(lengths)[:-1]
        widths = np.minimum(lengths, settings.passage_chars)
        self.passages_of_item = -((widths - lengths) // settings.stride) + (lengths > 0)
        self.item = offsets_to_row_indices(counts_to_offsets(self.passages_of_item))
        passage_offsets = (
            expand_ranges(np.zeros_like(starts), self.passages_of_item)
            * settings.stride
        )
        self.start = starts[self.item] + np.minimum(
            passage_offsets, (lengths - widths)[self.item]
        )
        self.width = widths[self.item]
        self.least_shared = settings.least_shared(self.width)

        self.q = int(settings.gram(widths[0]))
        positions = expand_ranges(starts, lengths - self.q + 1)
        grams = window_hashes(self.chars, self.q)[positions]
        order = np.argsort(grams)
        self.positions = positions[order].astype(np.int32)
        self.gram_offsets = run_offsets(grams[order])
        self.grams = grams[order][self.gram_offsets[:-1]]
        self.sieve_bits = len(self.grams).bit_length() + 4
        self.sieve = np.zeros(1 << self.sieve_bits, bool)
        self.sieve[hash_buckets(self.grams, self.sieve_bits)] = True

    def search(self, texts: NormalizedTexts) -> Columns:
        """Return text index, item index, start, end, fraction of passages found and edits for each matching pair."""
        chars = texts.spaced() if self.as_words else texts.chars
        origins = texts.origins
        text_starts = texts.starts
        text_ends = texts.ends
        matches = [np.zeros((3, 0), np.int64)]
        for passages, bands in self._candidates(chars, texts):
            for offset in range(0, len(passages), _ALIGNMENTS_PER_BATCH):
                batch = slice(offset, offset + _ALIGNMENTS_PER_BATCH)
                matches.append(self._align(chars, passages[batch], bands[batch]))
        passage, end, edits = np.concatenate(matches, axis=1)
        row = (
            np.searchsorted(text_starts, end - self.width[passage] // 2 - 1, "right")
            - 1
        )
        first_char, last_char = (
            origins[np.clip(position, text_starts[row], text_ends[row] - 1)]
            - origins[text_starts[row]]
            for position in (end - self.width[passage], end - 1)
        )
        order = np.lexsort((passage, row))
        row, passage = row[order], passage[order]
        pair_starts = np.flatnonzero(run_start_mask(row, self.item[passage]))
        item = self.item[passage[pair_starts]]
        return (
            row[pair_starts],
            self.numbers[item],
            np.minimum.reduceat(first_char[order], pair_starts),
            np.maximum.reduceat(last_char[order], pair_starts) + 1,
            np.add.reduceat(run_start_mask(row, passage), pair_starts, dtype=np.int64)
            / self.passages_of_item[item],
            np.minimum.reduceat(edits[order], pair_starts),
        )

    def _candidates(
        self, chars: np.ndarray, texts: NormalizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (passage, band) pairs that pass the q-gram filter, one chunk of text at a time."""
        grams = window_hashes(chars, self.q)
        max_match_chars = self.matching.reach
        positions = np.flatnonzero(self.sieve[hash_buckets(grams, self.sieve_bits)])
        entries = np.minimum(
            np.searchsorted(self.grams, grams[positions]), len(self.grams) - 1
        )
        posting_starts = self.gram_offsets[entries]
        counts = (self.gram_offsets[entries + 1] - posting_starts) * (
            self.grams[entries] == grams[positions]
        )
        # This many hits indicates repetitive text. Skip repeated substrings, which cannot contain a new match.
        if counts.sum() > len(chars):
            counts *= texts.unrepeated(max_match_chars)[positions]
        positions = positions[counts > 0]
        posting_starts = posting_starts[counts > 0]
        counts = counts[counts > 0]
        for chunk in slice_by_size(counts, _HITS_AT_ONCE):
            # Overlap chunks by the maximum match length so that each match is fully contained in one of them.
            window = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + max_match_chars),
            )
            item_positions = self.positions[
                expand_ranges(posting_starts[window], counts[window])
            ]
            yield self._full_bands(
                np.repeat(positions[window], counts[window]) - item_positions,
                item_positions,
            )

    def _full_bands(
        self, diagonals: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count hits per passage and band, and keep the pairs that reach the q-gram lemma's bound."""
        size, q = len(self.chars), self.q
        upper_band_keys = diagonals // self.matching.diagonals * size + item_positions
        hits = np.sort(np.concatenate([upper_band_keys, upper_band_keys - size]))
        min_hits = int(self.least_shared.min())
        window_ends = hits[min_hits - 1 :]
        window_starts = hits[: len(window_ends)][
            window_ends - hits[: len(window_ends)] <= self.matching.passage_chars - q
        ]

        bands, positions = np.divmod(window_starts, size)
        first_passages = np.searchsorted(self.start + self.width, positions + q)
        counts = np.maximum(
            np.searchsorted(self.start, positions, "right") - first_passages, 0
        )
        pair_keys = np.sort(
            np.repeat(bands, counts) * len(self.start)
            + expand_ranges(first_passages, counts)
        )
        bands, passages = np.divmod(
            pair_keys[run_start_mask(pair_keys)], len(self.start)
        )
        start_keys = bands * size + self.start[passages]
        n_shared = np.searchsorted(
            hits, start_keys + self.width[passages] - q, "right"
        ) - np.searchsorted(hits, start_keys)
        meets_bound = n_shared >= self.least_shared[passages]
        return passages[meets_bound], bands[meets_bound]

    def _align(
        self, chars: np.ndarray, passages: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Compute vectorized banded edit distances. The result's rows are matching passage, end offset and edits."""
        starts = self.start[passages]
        widths = self.width[passages]
        diagonals = np.arange(2 * self.matching.diagonals, dtype=np.int32)[:, None]
        region_starts = starts + bands * self.matching.diagonals
        region = chars.take(
            region_starts + np.arange(widths.max() + len(diagonals))[:, None],
            mode="clip",
        )
        cost = np.zeros((len(diagonals), len(passages)), np.int32)
        for step in range(widths.max()):
            next_cost = cost + (
                region[step : step + len(diagonals)]
                != self.chars.take(starts + step, mode="clip")
            )
            np.minimum(next_cost[:-1], cost[1:] + 1, out=next_cost[:-1])
            cost = np.where(
                step < widths,
                np.minimum.accumulate(next_cost - diagonals) + diagonals,
                cost,
            )
        alignments = np.stack(
            [passages, region_starts + widths + cost.argmin(axis=0), cost.min(axis=0)]
        )
        return alignments[:, alignments[2] <= self.matching.edit_budget(widths)]


def _case_folding_table() -> np.ndarray:
    """Map each code point to its lowercase form, or to a space if not alphanumeric. The last entry is a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_alnum = np.strings.isalnum(code_points.view("<U1"))
    is_upper = np.strings.isupper(code_points.view("<U1"))
    code_points[is_upper] = [
        ord(chr(code_point).lower()[0]) for code_point in code_points[is_upper]
    ]
    code_points[~is_alnum] = _SPACE
    return code_points[: np.flatnonzero(is_alnum)[-1] + 2].copy()
