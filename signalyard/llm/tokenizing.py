"""Encode texts as token ids inside a Spark task, using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from signalyard.llm.arrays import (
    expand_ranges,
    counts_to_offsets,
    slice_by_size,
    split_words,
    slice_by_text_bytes,
)

_LOOKUP_BYTES = 6 * 1024 * 1024
_WORDS_PER_BATCH = 1 << 13
_WORDS_PER_CALL = 1 << 7
_MAX_KNOWN_WORDS = 1 << 21

# Encodes to a single token in most vocabularies and rarely appears in text.
_SEPARATOR = "\N{DELETE}"

# A plain word consists of Latin-1 letters followed by at most one of these punctuation marks.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PUNCTUATION = ".,"

_SPACING_PROBE = " It's  a\ttest,\n\nisn't it?\r\n12 34 \x0b\x0c Zoë — 東京 ... ! "
_PLAIN_PROBE = "The QUICK. brown, fox jumpsOverTheLazyDogAndRunsOnAndOnWithoutEverStopping s ll Größe, ÉTÉ."

# The flattened token ids of several words, and the token count per word.
WordEncodings = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Two fast paths make encoding several times faster. Each is enabled only if it matches the tokenizer's output on a
    probe text. ``by_word`` encodes each distinct word only once, and requires a tokenizer that splits on whitespace and
    discards it. ``by_stem`` lowercases plain words and splits off their punctuation here, where it is cheaper, and
    requires a tokenizer that does no other preprocessing on them. A probe cannot prove that for an arbitrary tokenizer,
    so ``by_stem`` is opt-in.
    """

    def __init__(self, tokenizer_json: str, by_stem: bool = False):
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        stem_tokenizer = Tokenizer(self.tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        stem_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._words = _WordCache(self.tokenizer)
        self._stems = _WordCache(stem_tokenizer)

        self.by_stem = False
        self.by_word = self._agrees_on(_SPACING_PROBE)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        has_plain_tokens = any(
            re.fullmatch(f"[{_LETTERS}{_PUNCTUATION}]*", token.content)
            for token in added_tokens
        )
        self.by_stem = by_stem and self.by_word and not has_plain_tokens
        self.by_stem = self.by_stem and self._agrees_on(_PLAIN_PROBE)
        if self.by_stem and hasattr(self.tokenizer.model, "_resize_cache"):
            # Shrink the model's cache: it never sees a word twice, and would stay in worker memory after each task.
            self.tokenizer.model._resize_cache(_WORDS_PER_CALL)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return an iterator of token id arrays, one per text."""
        if self.by_word:
            return chain.from_iterable(
                self._from_words(texts[rows])
                for rows in slice_by_text_bytes(texts, _LOOKUP_BYTES)
            )
        return chain.from_iterable(
            _ids(self.tokenizer, texts[rows].to_pylist())
            for rows in slice_by_text_bytes(texts)
        )

    def _agrees_on(self, text: str) -> bool:
        return np.array_equal(
            *self._from_words(pa.array([text])), *_ids(self.tokenizer, [text])
        )

    def _from_words(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        ids, counts = (
            self._spell(dict_array.dictionary)
            if self.by_stem
            else self._words.spell(dict_array.dictionary)
        )
        word_indices = dict_array.indices.to_numpy()
        id_offsets = counts_to_offsets(counts).astype(np.int32)
        for rows in slice_by_size(np.diff(offsets), _WORDS_PER_BATCH):
            bounds = offsets[rows.start : rows.stop + 1]
            indices = word_indices[bounds[0] : bounds[-1]].astype(np.intp)
            sizes = counts.take(indices)
            yield from np.split(
                ids.take(expand_ranges(id_offsets.take(indices), sizes)),
                counts_to_offsets(sizes)[bounds[1:-1] - bounds[0]],
            )

    def _spell(self, words: pa.Array) -> WordEncodings:
        """Encode each word as a stem plus a suffix: the punctuation of a plain word, or the whole of any other word."""
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]?$")
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
        )
        suffixes = ""
        for punctuation in _PUNCTUATION:
            suffixes = pc.if_else(
                pc.ends_with(words, punctuation), punctuation, suffixes
            )
        stem_ids, stem_counts = self._stems.spell(stems)
        suffix_ids, suffix_counts = self._words.spell(
            pc.if_else(is_plain, suffixes, words)
        )
        return (
            np.insert(
                stem_ids, np.repeat(np.cumsum(stem_counts), suffix_counts), suffix_ids
            ),
            stem_counts + suffix_counts,
        )


class _WordCache:
    """A bounded cache of a tokenizer's word encodings."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        (self._separator,) = _ids(tokenizer, [_SEPARATOR])
        self._forget()

    def spell(self, words: pa.Array) -> WordEncodings:
        if len(self._known) > _MAX_KNOWN_WORDS:
            self._forget()
        dict_array = words.dictionary_encode()
        distinct = dict_array.dictionary
        # Build the hash table on the requested words, the smaller side, and probe it with the cached words.
        cache_indices = np.full(len(distinct) + 1, -1, np.int32)
        cache_indices[
            pc.index_in(self._known, distinct).fill_null(len(distinct)).to_numpy()
        ] = np.arange(len(self._known))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(distinct.take(misses))

        indices = cache_indices[dict_array.indices.to_numpy()]
        return (
            self._ids[
                expand_ranges(
                    counts_to_offsets(self._counts)[indices], self._counts[indices]
                )
            ],
            self._counts[indices],
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache words, joining them with the separator as one long text is much faster than many short ones."""
        bounds = np.append(
            np.arange(0, len(words), _WORDS_PER_CALL), len(words)
        ).astype(np.int32)
        batches = pa.ListArray.from_arrays(bounds, words)
        ids, counts = [self._ids], [self._counts]
        for batch, joined_text in zip(
            batches, pc.binary_join(batches, f" {_SEPARATOR} ").to_pylist(), strict=True
        ):
            (joined_ids,) = _ids(self._tokenizer, [f"{joined_text} {_SEPARATOR}"])
            if len(self._separator) == 1 and len(
                ends := np.flatnonzero(joined_ids == self._separator)
            ) == len(batch):
                ids.append(joined_ids[joined_ids != self._separator])
                counts.append(np.diff(ends, prepend=-1) - 1)
            else:
                per_word_ids = _ids(self._tokenizer, batch.as_py())
                ids += per_word_ids
                counts.append(list(map(len, per_word_ids)))
        self._known = pa.concat_arrays([self._known, words])
        self._ids, self._counts = np.concatenate(ids), np.concatenate(
            counts, dtype=np.int32
        )

    def _forget(self) -> None:
        self._known, self._ids, self._counts = (
            pa.array([], pa.string()),
            np.zeros(0, np.uint32),
            np.zeros(0, np.int32),
        )


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [
        np.array(encoding.ids, np.uint32)
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
