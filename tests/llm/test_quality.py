"""Test text statistics against a Python reference and the classifier on held-out rows. Low-quality text is synthetic."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm import quality
from signalyard.llm.logistic import SparseRows, fit_logistic, log_loss, sigmoid
from signalyard.llm.quality import classify_quality, train_quality_model
from tests.builders import make_df
from tests.compare import column, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def statistics(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_logistic_solver_converges_to_zero_gradient():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 4))
    targets = (rng.random(300) < sigmoid(features @ [2, -1, 0, 0.5])).astype(float)
    csr_arrays = np.tile(np.arange(4), 300), features.ravel(), np.arange(0, 1201, 4)
    weights = fit_logistic(
        partial(log_loss, [SparseRows(*csr_arrays, targets)]), 300, np.zeros(4), 0.01
    )
    assert features.T @ (
        sigmoid(features @ weights) - targets
    ) / 300 + 0.01 * weights == pytest.approx(0, abs=1e-3)


def test_feature_hashing_preserves_ngram_inner_products():
    def compute_exact_features(text: str) -> Counter:
        features = Counter()
        for tokens, n in [
            (words_of(text), 1),
            (words_of(text), 2),
            (text, 2),
            (text, 3),
            (text, 4),
        ]:
            ngrams = [
                repr(tokens[start : start + n]) for start in range(len(tokens) - n + 1)
            ]
            features.update(
                {
                    ngram: count / (len(ngrams) + 20)
                    for ngram, count in Counter(ngrams).items()
                }
            )
        return features

    texts = ["", "a", "the cat the cat", "a cat\nthé 😀😀 hat", "hat the"]
    columns, values, offsets, _ = quality._extract_features(
        pa.record_batch({"text": texts, "quality": [1.0] * len(texts)})
    )
    dense = np.zeros((len(texts), columns.max() + 1))
    dense[np.repeat(range(len(texts)), np.diff(offsets)), columns] = values
    exact_features = list(map(compute_exact_features, texts))
    expected_with_bias = [
        [
            1 + sum(left[ngram] * right[ngram] for ngram in left)
            for right in exact_features
        ]
        for left in exact_features
    ]
    assert dense @ dense.T == pytest.approx(np.array(expected_with_bias))


def test_probabilities_are_independent_of_shard_count(spark):
    rng = random.Random(4)
    docs_df = make_documents_df(
        spark,
        [(n, prose(rng, 30).replace(" ", " " if n % 2 else " | ")) for n in range(100)],
    )
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(n, n % 2 if n % 7 else 1) for n in range(100)]
    )
    models = (
        train_quality_model(docs_df, labels_df, l2=0.01, shard_bytes=size)
        for size in (1 << 20, 3500)
    )
    unsharded, sharded = (
        column(classify_quality(docs_df, model), "quality_probability")
        for model in models
    )
    assert (
        sharded == pytest.approx(unsharded, abs=1e-6)
        and max(unsharded) - min(unsharded) > 0.2
    )


def test_edge_case_rows_are_classified_by_statistics_alone_without_usable_labels(spark):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n \n",
        "a\r\na\na\n\n\n<é>😀 #",
        "x " * 8,
        "x " * 9,
        prose(rng, 60_000),
    ]
    texts += [
        prose(rng, 19),
        prose(rng, 20),
        *(f"{'1 2 3 4 5 6 7 8 9 ' * 2}{prose(rng, n)}" for n in (41, 42)),
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "|\x0b"], k=300)) for _ in range(10)
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (None, "x " * 8), (3, texts[3])]),
        "kept",
        "N_WORDS",
    )
    model = train_quality_model(
        docs_df, make_df(spark, LABELS_SCHEMA, [(1, None), (None, 1), (999, 0)])
    )
    predictions = collect_dicts(classify_quality(docs_df, model))
    assert len(predictions) == len(texts) + 2
    for row in predictions:
        expected = statistics(row["text"])
        assert row == row | expected | {
            "kept": not expected["base_failed"],
            "quality_probability": 0.5,
        }
    assert (
        collect_sorted_tuples(classify_quality(make_documents_df(spark, []), model))
        == []
    )


def test_model_trained_on_noisy_labels_is_accurate_and_calibrated_on_held_out_rows(
    spark,
):
    rng = random.Random(3)
    separators = [
        " " if n % 2 else rng.choice([" | ", "$$$ ", "!! "]) for n in range(1400)
    ]
    rows = [
        (n, prose(rng, 60).replace(" ", separator))
        for n, separator in enumerate(separators)
    ]
    labels = [(n, n % 2 if rng.random() < 0.85 else 1 - n % 2) for n in range(1200)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[0]]), "quality", "held_out", "shard"
    )
    model = train_quality_model(
        docs_df, make_df(spark, LABELS_SCHEMA, labels + labels[:5]), max_rows=1100
    )

    predictions = collect_dicts(
        classify_quality(docs_df.where("doc_id >= 1200"), model)
    )
    assert np.mean([row["kept"] == row["doc_id"] % 2 for row in predictions]) > 0.98
    for true_label, expected_probability in [(1, 0.85), (0, 0.15)]:
        probabilities = [
            row["quality_probability"]
            for row in predictions
            if row["doc_id"] % 2 == true_label
        ]
        assert np.mean(probabilities) == pytest.approx(expected_probability, abs=0.08)
