"""Test the batch helpers against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from signalyard.llm.arrays import (
    Texts,
    slice_by_size,
    split_words,
    rebatch_by_key,
    window_hashes,
)
from tests.llm.corpus import words_of

QUICK_SETTINGS = settings(max_examples=100, deadline=None, database=None)


@QUICK_SETTINGS
@given(
    st.lists(
        st.text("aZ \t\n\x0b\x0c\r\x00\x1f\xa0é😀", max_size=30), min_size=2, max_size=6
    )
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(texts):
    column = pa.array(texts)[1:]
    expected = [words_of(text) for text in texts[1:]]
    words, offsets = split_words(column)
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == expected

    view = Texts.of(column)
    pairs = set(zip(words.to_pylist(), view.hashes(view.words()).tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@QUICK_SETTINGS
@given(st.lists(st.integers(0, 1), max_size=200), st.integers(1, 12))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = window_hashes(np.array(values, np.uint8), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@QUICK_SETTINGS
@given(st.lists(st.integers(0, 4), max_size=20), st.integers(1, 5))
def test_rebatch_by_key_preserves_rows_without_splitting_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in rebatch_by_key(batches, "key")
        for start, end in zip(bounds, bounds[1:])
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_oversized_row_gets_its_own_slice():
    assert list(slice_by_size(np.array([2, 3, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
