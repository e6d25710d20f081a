"""Test the similarity join and connected components against a brute-force Python implementation."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from signalyard.llm import crowds
from signalyard.llm.frames import BROADCAST_SETTING
from signalyard.llm.near_duplicates import (
    ChosenPathSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from signalyard.llm.shingles import ShingleSets
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    make_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)


def shingles(text: str | None) -> set[tuple]:
    words = words_of(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_connected_components(ids, edges) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in ids}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {doc_id: min(members) for doc_id, members in components.items()}


def find_similar_pairs(texts: list[str | None]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= 75 * (len(a) + len(b) - len(a & b))
    ]


def brute_force_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    components = find_connected_components(range(len(texts)), find_similar_pairs(texts))
    return [
        (doc_id, len(shingles(texts[doc_id])), min_id, doc_id == min_id)
        for doc_id, min_id in components.items()
    ]


def apply_random_word_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = prose(rng, 1, "south")
    return " ".join(words)


def collect_duplicate_groups(docs_df, **options) -> list[tuple]:
    return collect_sorted_tuples(
        group_near_duplicates(docs_df, ChosenPathSettings(**options)),
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    )


def test_groups_match_brute_force_for_threshold_pairs_chains_and_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
    ]
    for _ in range(15):
        words = prose(rng, 105).split()
        texts += [" ".join(words[:104]), " ".join(words[:79]), " ".join(words[26:104])]
    chain_words = prose(rng, 300).split()
    long_text = prose(rng, 60_000)
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)
    ] + [long_text, apply_random_word_edits(rng, long_text, 500)]
    rng.shuffle(texts)
    docs_df = with_conflicting_columns(
        make_documents_df(spark, list(enumerate(texts))),
        "node",
        "member",
        "parent",
        "kept",
        "text_hash",
    )
    assert collect_duplicate_groups(docs_df) == brute_force_duplicate_groups(texts)


def test_small_leaf_size_matches_brute_force_for_dense_clusters_and_shared_passages(
    spark, set_conf
):
    set_conf(BROADCAST_SETTING, "0")
    rng = random.Random(2)
    original = prose(rng, 120)
    passage = prose(rng, 30)
    texts = [
        apply_random_word_edits(rng, original, rng.randrange(1, 7)) for _ in range(70)
    ] + [original] * 30
    texts += [apply_random_word_edits(rng, text, 3) for text in texts[:20]]
    texts_with_passage = [f"{passage} {prose(rng, 60)}" for _ in range(50)]
    texts += texts_with_passage + [
        apply_random_word_edits(rng, text, 2) for text in texts_with_passage[:15]
    ]
    rng.shuffle(texts)
    assert collect_duplicate_groups(
        make_documents_df(spark, list(enumerate(texts))), leaf_size=8
    ) == brute_force_duplicate_groups(texts)


@pytest.mark.parametrize("is_large", [False, True])
def test_remaining_groups_cover_all_similar_pairs_not_yet_connected(
    spark, monkeypatch, is_large
):
    monkeypatch.setattr(crowds, "_SMALL_CROWD_BLOCKS", 0 if is_large else 100)
    rng = random.Random(4)
    original = prose(rng, 100).split()
    lengths = rng.choices([75, 85, 100], [1, 1, 20], k=300)
    texts = [
        apply_random_word_edits(rng, " ".join(original[:length]), rng.randrange(7))
        for length in lengths
    ]
    members_df = make_documents_df(spark, list(enumerate(texts))).selectExpr(
        "*", "doc_id AS member", "0L AS node", "0.125D AS load"
    )
    connected_ids = {0} | {
        doc_id
        for doc_id, text in enumerate(texts)
        if len(shingles(text) - shingles(" ".join(original))) <= 10
    }
    components_df = make_df(
        spark,
        "doc_id BIGINT, parent BIGINT",
        [(doc_id, 0) for doc_id in connected_ids - {0}],
    )
    groups_df = crowds.find_remaining_groups(
        members_df.drop("text"),
        components_df,
        members_df.select("member", "text"),
        5,
        Fraction(3, 4),
    )

    groups = [
        members
        for (members,) in collect_sorted_tuples(
            groups_df.groupBy("group").agg(F.collect_list("member")).drop("group")
        )
    ]
    candidate_pairs = {
        pair for members in groups for pair in combinations(sorted(members), 2)
    }
    assert (
        set()
        != {
            pair
            for pair in find_similar_pairs(texts)
            if not connected_ids.issuperset(pair)
        }
        <= candidate_pairs
    )
    pruned_pairs = {
        pair
        for pair in combinations(range(300), 2)
        if not connected_ids.issuperset(pair)
    } - candidate_pairs
    assert max(map(len, groups)) < 50 and (
        len(pruned_pairs) > len(candidate_pairs) if is_large else not pruned_pairs
    )


def test_drop_near_duplicates_handles_duplicate_rows_shared_ids_and_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (3, "b"),
        (None, "a"),
        (4, None),
        (4, None),
        (5, "c"),
        (5, "d"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "kept", "row")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept", "row", "odd.`name"]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (1, "a"),
        (4, None),
        (5, "c"),
        (5, "d"),
    ]


def test_lower_threshold_adds_branches_and_higher_recall_adds_trees(spark):
    assert (
        ChosenPathSettings(recall=0.9).trees
        < ChosenPathSettings().trees
        < ChosenPathSettings(recall=0.999999).trees
    )
    assert (
        ChosenPathSettings().branches,
        ChosenPathSettings(threshold=0.5).branches,
    ) == (2, 4)
    docs_df = make_documents_df(spark, [(1, "a b c"), (2, "b c d"), (3, "c d e f")])
    assert collect_duplicate_groups(docs_df, shingle_words=1, threshold=0.5) == [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 4, 3, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_duplicate_groups(make_documents_df(spark, [])) == []


def test_minhash_agreement_estimates_jaccard_similarity():
    rng = random.Random(3)
    texts = [
        " ".join(words[:size])
        for words in (prose(rng, 44).split() for _ in range(200))
        for size in (44, 34)
    ]
    signatures = ShingleSets.of(pa.array(texts), 5).minwise_tokens()
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.75 * 0.25 / 128), rel=0.2)
