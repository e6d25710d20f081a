"""Test language identification on held-out texts in three synthetic languages."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm.language_id import identify_languages, train_language_model
from tests.compare import column, collect_sorted_tuples
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, prose(rng, 300, language), language)
        for n, language in enumerate([*SYLLABLES, "north", "north"] * 4)
    ]
    return train_language_model(
        make_documents_df(
            spark, [*rows, (None, None, "north"), (99, "zzz", None)], "lang STRING"
        )
    )


def test_detects_languages_and_their_proportions(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"north": 3},
        {"south": 100},
        {"north": 70, "south": 30},
        {"east": 100, "north": 60, "south": 40},
    ]
    mixtures += [{"north": 60_000, "east": 600}]
    texts = [
        " ".join(prose(rng, count, language) for language, count in mixture.items())
        for mixture in mixtures
    ]
    predictions = (
        identify_languages(make_documents_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, mixture in zip(predictions, mixtures, strict=True):
        shares = {
            language: count / sum(mixture.values())
            for language, count in mixture.items()
        }
        assert row.lang_shares == pytest.approx(shares, abs=0.02)
        assert (row.lang_pred, row.lang_score) == (
            next(iter(mixture)),
            pytest.approx(max(shares.values()), abs=0.02),
        )


def test_penalty_controls_whether_loanword_counts_as_second_language(spark, model):
    docs_df = make_documents_df(spark, [(1, f"{prose(random.Random(3), 400)} кожила")])
    lang_shares = [
        column(identify_languages(docs_df, model, penalty=penalty), "lang_shares")[0]
        for penalty in (2, 0.1)
    ]
    assert list(map(len, lang_shares)) == [1, 2]


def fit_language_mixture(
    likelihoods: np.ndarray, languages: list[str]
) -> dict[str, float]:
    """Fit each language subset by expectation-maximisation and return the shares with the best penalised likelihood."""
    candidates = []
    for size in range(1, len(languages) + 1):
        for subset in map(list, combinations(range(len(languages)), size)):
            shares = np.full(size, 1 / size)
            for _ in range(200):
                shares *= (likelihoods[subset] / (shares @ likelihoods[subset])).mean(
                    axis=1
                )
            score = np.log(shares @ likelihoods[subset]).sum() - 2 * (
                size - 1
            ) * math.log1p(likelihoods.shape[1])
            candidates.append(
                (
                    score,
                    {
                        languages[i]: share
                        for i, share in zip(subset, shares, strict=True)
                    },
                )
            )
    return max(candidates, key=lambda candidate: candidate[0])[1]


def test_selected_languages_match_exhaustive_search(spark, model):
    rng = random.Random(4)
    mixtures = (
        [rng.choice([0, 1, 2, 5, 40]) + (language == "north") for language in SYLLABLES]
        for _ in range(40)
    )
    texts = [
        " ".join(map(prose, [rng] * 3, word_counts, SYLLABLES))
        for word_counts in mixtures
    ]
    predictions = identify_languages(
        make_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    assert {len(row.lang_shares) for row in predictions} == {1, 2, 3}
    for row in predictions:
        likelihoods, _ = model.word_likelihoods(pa.array([row.text]))
        assert row.lang_shares == pytest.approx(
            fit_language_mixture(likelihoods, model.languages), abs=1e-3
        )


def test_distinguishes_two_hundred_languages(spark):
    rng = random.Random(5)
    lexicons = [
        ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)]
        for _ in range(200)
    ]
    splits = (
        [
            (n, " ".join(rng.choices(words, k=k)), f"l{n}")
            for n, words in enumerate(lexicons)
        ]
        for k in (200, 15)
    )
    train_df, test_df = (
        make_documents_df(spark, rows, "lang STRING") for rows in splits
    )
    assert (
        collect_sorted_tuples(
            identify_languages(test_df, train_language_model(train_df)),
            "lang_pred = lang",
        )
        == [(True,)] * 200
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 … 😀"),
        (4, "THERON"),
        (4, "THERON"),
        (None, "кожи"),
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(make_documents_df(spark, rows), "lang", "lang_pred"),
        model,
    )
    assert collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "round(lang_score)"
    ) == [
        (None, "east", 1.0),
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
        *[(4, "north", 1.0)] * 2,
    ]
    assert (
        collect_sorted_tuples(identify_languages(make_documents_df(spark, []), model))
        == []
    )


def test_ties_resolve_to_first_language_and_empty_model_predicts_undetermined(spark):
    docs_df = make_documents_df(
        spark, [(1, "same words", "b"), (2, "same words", "a")], "lang STRING"
    )
    for train_df, expected in [
        (docs_df, ("a", 0.5)),
        (docs_df.where("false"), ("und", 0.0)),
    ]:
        predictions_df = identify_languages(docs_df, train_language_model(train_df))
        assert (
            collect_sorted_tuples(predictions_df, "lang_pred", "round(lang_score, 6)")
            == [expected] * 2
        )
