"""Word probabilities under a subword unigram model, marginalised over all segmentations.

Based on Kudo, "Subword Regularization", 2018. The forward-backward recursion is vectorised over the words of a batch.
"""

import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from signalyard.llm.arrays import Texts, expand_ranges

_WORD_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# End-of-word sentinel. It is outside the byte range, so no piece contains it.
_STOP = 256
_NUM_SYMBOLS = 257

# A vectorised step costs as much as this many scalar steps, so the last few words are finished individually.
_FEW_WORDS = 8
_POSITIONS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class Vocabulary:
    """A byte trie of subword pieces with their natural-log probabilities.

    ``edges[i]`` is the edge into node ``i + 1``, encoded as ``parent * 257 + byte``. The root is node 0.
    """

    edges: np.ndarray
    piece_of_node: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary with piece ids in input order, adding missing single bytes so any text can be encoded."""
        min_weight = min(weights.values())
        weights = weights | {
            bytes([byte]): min_weight
            for byte in range(256)
            if bytes([byte]) not in weights
        }
        prefixes = {
            piece[:length] for piece in weights for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        piece_of_node = np.full(len(nodes), -1, np.int32)
        piece_of_node[[nodes[piece] for piece in weights]] = np.arange(len(weights))
        edges = np.array(
            [
                nodes[prefix[:-1]] * _NUM_SYMBOLS + prefix[-1]
                for prefix in nodes
                if prefix
            ],
            np.int32,
        )
        return cls(
            edges,
            piece_of_node,
            np.log(np.array(list(weights.values())) / sum(weights.values())),
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str | Path) -> "Vocabulary":
        """Load the pieces and scores of a SentencePiece model.

        Unigram scores are log-probabilities. BPE scores are integers that only rank the pieces by frequency, so they
        are converted to probabilities using Zipf's law. Fallback bytes get the probability of the rarest piece.
        """
        model = SentencePieceProcessor(model_file=str(model_file))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece
            for piece in range(model.get_piece_size())
            if not any(check(piece) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        weights = (
            1 / ranks if np.array_equal(scores, scores.round()) else np.exp(scores)
        )
        pieces = [
            piece.replace(_WORD_MARK, " ").encode() for piece in model.id_to_piece(ids)
        ]
        return cls.from_weights(dict(zip(pieces, weights.tolist(), strict=True)))


class Lattice:
    """All segmentations of a batch of words into vocabulary pieces. Each word is prefixed with a space."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        texts = Texts.of(words)
        self.lengths = np.diff(texts.offsets) + 1
        self.starts = texts.offsets[:-1] + 2 * np.arange(len(words))
        self.ends = self.starts + self.lengths
        symbols = np.full(len(texts.data) + 2 * len(words), _STOP, np.int32)
        symbols[self.starts] = ord(" ")
        symbols[expand_ranges(self.starts + 1, self.lengths - 1)] = texts.data

        # pieces[n - 1, i] is the n-byte piece starting at position i, or -1, which indexes the appended -inf weight.
        self.weights = np.append(vocabulary.log_probabilities, -np.inf)
        levels = []
        positions = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int32)
        while len(positions):
            edge_keys = nodes * _NUM_SYMBOLS + symbols[positions + len(levels)]
            children = np.searchsorted(vocabulary.edges, edge_keys, "right").astype(
                np.int32
            )
            exists = vocabulary.edges[children - 1] == edge_keys
            positions = positions[exists]
            nodes = children[exists]
            levels.append(np.full(len(symbols), -1, np.int32))
            levels[-1][positions] = vocabulary.piece_of_node[nodes]
        self.pieces = np.stack(levels[:-1])

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        return self._sweep(forward=True)[self.ends]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting words by ``word_counts``."""
        log_alpha = self._sweep(forward=True)
        log_beta = self._sweep(forward=False)
        log_alpha += np.repeat(
            np.log(word_counts) - log_alpha[self.ends], self.lengths + 1
        )
        level, position = np.nonzero(self.pieces >= 0)
        piece = self.pieces[level, position]
        counts = np.exp(
            log_alpha[position] + self.weights[piece] + log_beta[position + level + 1]
        )
        return np.bincount(piece, counts, len(self.weights) - 1)

    def _sweep(self, forward: bool) -> np.ndarray:
        """Return each position's forward (from word start) or backward (to word end) log-probability over all paths."""
        log_probs = np.zeros(self.pieces.shape[1])
        longest_first = np.argsort(-self.lengths, kind="stable")
        origins = (self.starts if forward else self.ends)[longest_first]
        active_counts = np.searchsorted(
            -self.lengths[longest_first], -np.arange(1, self.lengths.max() + 1), "right"
        )
        batch_sizes = active_counts[active_counts > _FEW_WORDS]
        for distance, batch_size in enumerate(batch_sizes, 1):
            sizes = np.arange(1, min(distance, len(self.pieces)) + 1)[:, None]
            current_pos = origins[:batch_size] + (distance if forward else -distance)
            prev_pos = current_pos - sizes if forward else current_pos + sizes
            terms = (
                log_probs[prev_pos]
                + self.weights[
                    self.pieces[sizes - 1, prev_pos if forward else current_pos]
                ]
            )
            max_term = terms.max(axis=0)
            log_probs[current_pos] = max_term + np.log(
                np.exp(terms - max_term).sum(axis=0)
            )
        for origin, length in zip(
            origins[:_FEW_WORDS], self.lengths[longest_first[:_FEW_WORDS]], strict=True
        ):
            for start in range(len(batch_sizes) + 1, length + 1, _POSITIONS_PER_BATCH):
                distances = np.arange(
                    start, min(start + _POSITIONS_PER_BATCH, length + 1)
                )
                self._advance_alone(log_probs, origin, distances, forward)
        return log_probs

    def _advance_alone(
        self, log_probs: np.ndarray, origin: int, distances: np.ndarray, forward: bool
    ) -> None:
        """Update ``log_probs`` in place at consecutive distances from one word's origin, one piece at a time."""
        sizes = np.arange(1, len(self.pieces) + 1)
        direction = 1 if forward else -1
        ends, lengths = np.nonzero(distances[:, None] >= sizes)
        ends, lengths = distances[ends], sizes[lengths]
        pieces = self.pieces[
            lengths - 1, origin + ends - lengths if forward else origin - ends
        ]
        ends = ends[pieces >= 0]
        lengths = lengths[pieces >= 0]
        weights = self.weights[pieces[pieces >= 0]]

        lookback = np.arange(max(distances[0] - len(sizes), 0), distances[0])
        sums = log_probs[origin + direction * lookback].tolist() + [-math.inf] * len(
            distances
        )
        for end, length, weight in zip(
            (ends - lookback[0]).tolist(),
            lengths.tolist(),
            weights.tolist(),
            strict=True,
        ):
            term = sums[end - length] + weight
            total = sums[end]
            sums[end] = max(term, total) + math.log1p(math.exp(-abs(term - total)))
        log_probs[origin + direction * distances] = sums[len(lookback) :]
