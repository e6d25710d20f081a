"""Tokenizer adapters that map each token to its bytes, so that two tokenizations of a text can be aligned.

All input texts must be empty or start with the prefix space that SentencePiece would add.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from signalyard.llm.arrays import (
    Texts,
    expand_ranges,
    counts_to_offsets,
    row_sums,
    slice_by_text_bytes,
)

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_SEGMENTS_PER_LINE = 128

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to consecutive code points from U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Tokens:
    """Flattened token IDs for a batch of texts, with per-text ``offsets``."""

    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TokenizerAdapter:
    """A common interface to byte-level and SentencePiece tokenizers.

    ``pieces`` holds the bytes of each token ID. ``words_apart`` means that text after a word cannot change its tokens.
    """

    encode: Callable[[list[str]], Sequence[Sequence[int]]]
    pieces: pa.Array
    words_apart: bool

    @property
    def widths(self) -> np.ndarray:
        return pc.binary_length(self.pieces).to_numpy()

    def spell(self, texts: pa.Array) -> Tokens:
        """Tokenize each text, returning no tokens for texts that do not round-trip byte for byte."""
        ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int64)]
        for rows in slice_by_text_bytes(texts):
            encoded = [
                np.array(token_ids, np.int32)
                for token_ids in self.encode(texts[rows].to_pylist())
            ]
            flat_ids = np.concatenate(encoded)
            sizes = np.array(list(map(len, encoded)))
            decoded = _concat_by_bounds(
                self.pieces.take(flat_ids), counts_to_offsets(sizes)
            )
            is_lossless = pc.equal(decoded, texts[rows].cast(decoded.type)).to_numpy(
                zero_copy_only=False
            )
            ids.append(flat_ids[np.repeat(is_lossless, sizes)])
            counts.append(sizes * is_lossless)
        return Tokens(np.concatenate(ids), counts_to_offsets(np.concatenate(counts)))

    def spell_in_lines(self, segments: pa.Array, bounds: np.ndarray) -> Tokens:
        """Tokenize segments, encoding those between consecutive ``bounds`` as one line.

        This is faster than :meth:`spell` for many short segments.
        """
        line_tokens = self.spell(_concat_by_bounds(segments, bounds))
        is_encoded = np.repeat(np.diff(line_tokens.offsets) > 0, np.diff(bounds))
        byte_offsets = counts_to_offsets(
            pc.binary_length(segments).to_numpy() * is_encoded
        )
        offsets = np.searchsorted(
            np.cumsum(self.widths[line_tokens.ids]), byte_offsets, "right"
        )
        # A segment that does not round-trip fails its whole line, so retry that line's segments individually.
        retry_tokens = self.spell(segments.filter(~is_encoded))
        counts = np.diff(offsets)
        counts[~is_encoded] = np.diff(retry_tokens.offsets)
        insert_positions = np.repeat(offsets[:-1][~is_encoded], counts[~is_encoded])
        return Tokens(
            np.insert(line_tokens.ids, insert_positions, retry_tokens.ids),
            counts_to_offsets(counts),
        )


@dataclass(frozen=True)
class TokenizerFile:
    """A byte-level ``tokenizers`` JSON file or a SentencePiece model, in a form that can be serialized to executors."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")

    def load(self) -> TokenizerAdapter:
        return (
            _load_byte_level(self.content.decode())
            if self.is_json
            else _load_sentencepiece(self.content)
        )


def tokenize_texts(
    adapters: Sequence[TokenizerAdapter], texts: pa.Array
) -> Iterator[tuple[slice, list[Tokens]]]:
    """Yield row slices of ``texts`` with the tokens from each adapter.

    A text that fails to round-trip with any adapter gets no tokens from any of them.

    If all tokenizers allow it, texts are split before the spaces that follow a word, and each distinct segment is
    encoded once. This gives the same IDs as encoding whole texts, at a fraction of the cost.
    """
    by_word = all(adapter.words_apart for adapter in adapters)
    segments, offsets = _split_segments(Texts.of(texts), by_word)
    dict_array = segments.dictionary_encode()
    distinct_segments = Texts.of(dict_array.dictionary)
    segment_ids = dict_array.indices.to_numpy()
    is_boundary = ~(
        _follows_word(distinct_segments.data, distinct_segments.offsets) & by_word
    )
    is_boundary[::_SEGMENTS_PER_LINE] = is_boundary[-1] = True
    token_lookups = [
        adapter.spell_in_lines(dict_array.dictionary, np.flatnonzero(is_boundary))
        for adapter in adapters
    ]
    token_counts = [np.diff(lookup.offsets) for lookup in token_lookups]
    is_unencodable = np.minimum.reduce(token_counts) == 0

    for rows in slice_by_text_bytes(texts):
        bounds = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
        batch_segment_ids = segment_ids[offsets[rows.start] : offsets[rows.stop]]
        in_valid_text = np.repeat(
            row_sums(is_unencodable[batch_segment_ids], bounds, np.int64) == 0,
            np.diff(bounds),
        )
        batch_tokens = []
        for lookup, counts in zip(token_lookups, token_counts, strict=True):
            sizes = counts[batch_segment_ids] * in_valid_text
            batch_tokens.append(
                Tokens(
                    lookup.ids[expand_ranges(lookup.offsets[batch_segment_ids], sizes)],
                    counts_to_offsets(sizes)[bounds],
                )
            )
        yield rows, batch_tokens


def _split_segments(texts: Texts, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments and return them with per-text offsets. No segment is empty or a single space."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    if by_word:
        space_positions = np.flatnonzero(texts.data == ord(" "))
        is_boundary[space_positions[_follows_word(texts.data, space_positions)]] = True
        is_boundary[texts.offsets - 1] = False
    is_boundary[texts.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Texts(texts.data, bounds).column(pa.large_string()), np.searchsorted(
        bounds, texts.offsets
    )


def _follows_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely neither whitespace nor a space marker.

    In UTF-8, the space marker and all non-ASCII whitespace start with one of the bytes C2, E1, E2 or E3.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    return (
        (padded[positions + 2] > ord(" "))
        & (padded[positions + 1] != 0xC2)
        & (padded[positions] - np.uint8(0xE1) > 2)
    )


def _concat_by_bounds(strings: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the strings between each pair of consecutive ``bounds``."""
    texts = Texts.of(strings)
    return Texts(texts.data, texts.offsets[bounds]).column(strings.type)


def _load_byte_level(config_json: str) -> TokenizerAdapter:
    # Spark runs one task per core already.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(config_json)
    config = json.loads(config_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)), 0x100)
    )
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    pieces = {
        token_id: token.translate(unicode_to_byte).encode("latin-1", "replace")
        for token, token_id in vocab.items()
    }
    pieces |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }

    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return TokenizerAdapter(
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        pa.array(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
            pa.large_binary(),
        ),
        splits_words
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"]),
    )


def _load_sentencepiece(model_proto: bytes) -> TokenizerAdapter:
    model = SentencePieceProcessor(model_proto=model_proto)
    vocab = model.id_to_piece(list(range(model.vocab_size())))
    pieces = [
        (
            bytes.fromhex(token[3:5])
            if model.is_byte(token_id)
            else token.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, token in enumerate(vocab)
    ]
    return TokenizerAdapter(
        lambda texts: model.encode([text[1:] for text in texts], num_threads=1),
        pa.array(pieces, pa.large_binary()),
        not any(b" " in piece.lstrip(b" ") for piece in pieces),
    )
