"""Task-local word shingle sets: construction, MinHash signatures and exact Jaccard comparison."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from signalyard.llm.arrays import (
    Texts,
    run_start_mask,
    expand_ranges,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    row_sums,
    slice_by_text_bytes,
    window_hashes,
)

NUM_MINHASH_TOKENS = 128

_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct 64-bit hashes of each text's shingles."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, width: int) -> "ShingleSets":
        """Build shingles of ``width`` words, lowercasing ASCII letters only.

        A text with fewer words produces one shingle, and a text with no words produces none.
        """
        shingle_sets = []
        for rows in slice_by_text_bytes(column):
            texts = Texts.of(column[rows]).lower()
            words = texts.words()
            n_words = np.diff(words.offsets)
            padded_offsets = counts_to_offsets(np.maximum(n_words, width))
            padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
            padded_hashes[expand_ranges(padded_offsets[:-1], n_words)] = texts.hashes(
                words
            )
            shingles = mix64(window_hashes(padded_hashes, width))
            for start, count in zip(
                padded_offsets[:-1],
                np.maximum(n_words - width + 1, n_words > 0),
                strict=True,
            ):
                row_hashes = np.sort(shingles[start : start + count])
                shingle_sets.append(
                    np.append(
                        row_hashes[:1],
                        row_hashes[1:][row_hashes[1:] != row_hashes[:-1]],
                    )
                )
        return cls(
            np.concatenate(shingle_sets),
            counts_to_offsets(list(map(len, shingle_sets))),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self, start: int, end: int) -> "ShingleSets":
        bounds = self.offsets[start : end + 1]
        return ShingleSets(self.hashes[bounds[0] : bounds[-1]], bounds - bounds[0])

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit checksums that fingerprint each set."""
        return tuple(
            row_sums(hashes, self.offsets).view(np.int64)
            for hashes in (self.hashes, mix64(self.hashes))
        )

    def minwise_tokens(self) -> np.ndarray:
        """Return each set's MinHash signature: a 32-bit token for each of :data:`NUM_MINHASH_TOKENS` permutations.

        The probability that two sets agree on a token equals their Jaccard similarity.
        """
        non_empty = self.sizes > 0
        odd_hashes = self.hashes | np.uint64(1)
        starts = self.offsets[:-1][non_empty]
        permuted = np.empty_like(odd_hashes)
        min_hashes = np.zeros((len(non_empty), NUM_MINHASH_TOKENS), np.uint64)
        multipliers = mix64(np.arange(NUM_MINHASH_TOKENS)) | np.uint64(1)
        min_hashes[non_empty] = np.transpose(
            [
                np.minimum.reduceat(np.multiply(odd_hashes, m, permuted), starts)
                for m in multipliers
            ]
        )
        return mix64(min_hashes).astype("<u4")

    def similar_pairs(self, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all pairs of sets whose exact Jaccard similarity is at least ``threshold``."""
        n_sets, sizes = len(self.sizes), self.sizes
        order = np.argsort(self.hashes, kind="stable")
        is_first = run_start_mask(self.hashes[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = offsets_to_row_indices(self.offsets)[order][is_shared]
        columns = np.cumsum(is_first[is_shared]) - 1

        intersections = np.zeros((n_sets, n_sets), np.int64)
        block_size = max(_MATRIX_CELLS // n_sets, 1)
        for block_start in range(0, columns.max(initial=-1) + 1, block_size):
            block = slice(
                *np.searchsorted(columns, [block_start, block_start + block_size])
            )
            incidence = np.zeros(
                (n_sets, columns[block][-1] - block_start + 1), np.float32
            )
            incidence[rows[block], columns[block] - block_start] = 1
            intersections += (incidence @ incidence.T).astype(np.int32)
        intersections *= threshold.numerator + threshold.denominator
        intersections -= threshold.numerator * sizes
        return np.nonzero(
            np.triu(intersections >= threshold.numerator * sizes[:, None], 1)
        )
