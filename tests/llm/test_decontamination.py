"""Test leak detection against unbanded edit distance. Benchmark items and their corrupted copies are synthetic."""

import random
import re
import time

import pytest

from signalyard.llm import decontamination
from signalyard.llm.decontamination import (
    Matcher,
    MatchSettings,
    find_leaks,
    flag_contamination,
)
from signalyard.llm.frames import BROADCAST_SETTING
from tests.builders import make_df
from tests.compare import collect_sorted_tuples
from tests.costs import measured
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns


def min_substring_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_char_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "C"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def brute_force_matches(
    texts: list[str], items: list[str], settings: MatchSettings
) -> list[tuple]:
    def normalize(text: str) -> str:
        return re.sub(r"[\W_]+", " ", text.lower())

    matches = []
    for row, text in enumerate(map(normalize, texts)):
        for item_index, item in enumerate(normalize(item).strip() for item in items):
            width = min(len(item), settings.passage_chars)
            starts = {*range(0, len(item) - width, settings.stride), len(item) - width}
            distances = [
                min_substring_edit_distance(item[start : start + width], text)
                for start in starts
            ]
            within_budget = [
                distance
                for distance in distances
                if distance <= settings.edit_budget(width)
            ]
            if within_budget and width >= settings.min_item_chars:
                matches.append(
                    (
                        row,
                        item_index,
                        len(within_budget) / len(distances),
                        min(within_budget),
                    )
                )
    return matches


def search(
    texts: list[str], items: list[str], settings: MatchSettings = MatchSettings()
) -> list[tuple]:
    """Return the matches as sorted (row, item, start, end, share, edits) tuples."""
    matcher = Matcher(settings)
    return sorted(
        row
        for index in matcher.index(items)
        for row in zip(*index.search(matcher.fold(texts)), strict=True)
    )


@pytest.mark.parametrize(
    ("hits_at_once", "min_item_chars"), [(1 << 19, 12), (7, 12), (1 << 19, 3), (7, 3)]
)
def test_search_matches_brute_force(monkeypatch, hits_at_once, min_item_chars):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(1)
    settings = MatchSettings(
        passage_chars=20, stride=6, error_rate=0.15, q=3, min_item_chars=min_item_chars
    )
    items = [
        "".join(rng.choices("abcdÉ ,", k=length)) for length in (0, 5, 16, 24, 45)
    ] + ["a" * 25, " ."]
    items += ["abc", "dab cad", "ab" * 12]
    texts = ["", "a" * 17, "\0", "a" * 90, "ab" * 40 + "c" + "ab" * 40]
    for _ in range(40):
        padding = [
            "".join(rng.choices("abcd ", k=rng.choice([0, 0, 12]))) for _ in range(2)
        ]
        texts.append(
            apply_random_char_edits(
                rng, rng.choice(items)[rng.randrange(4) :], rng.randrange(6)
            ).join(padding)
        )

    actual = [
        (row, item, share, edits)
        for row, item, _, _, share, edits in search(texts, items, settings)
    ]
    expected = brute_force_matches(texts, items, settings)
    assert actual == expected and len(expected) > 10


def test_finds_items_of_varying_length_within_edit_budget():
    rng = random.Random(4)
    items = ["".join(rng.choices("abcdefgh", k=length)) for length in range(8, 40)]
    texts = [
        f"xy{apply_random_char_edits(rng, item, n_edits)}z"
        for item in items
        for n_edits in (1, 2)
    ]
    actual = [
        (row, item, share, edits)
        for row, item, _, _, share, edits in search(texts, items)
    ]
    assert (
        actual == brute_force_matches(texts, items, MatchSettings())
        and len(actual) > 30
    )


def test_short_items_match_unless_inside_word_or_below_min_length():
    items = ["What is the capital of France?", "中国的首都是哪里？", "猫", "Yes", "?!"]
    texts = [
        "what is the capitol of france",
        "请问中国的首都是哪里呢",
        "一只猫咪",
        "eyes, yesterday",
        "yes",
        "Eyes? Yes!",
        "?!",
    ]
    assert [match[:2] for match in search(texts, items)] == [
        (0, 0),
        (1, 1),
        (2, 2),
        (4, 3),
        (5, 3),
    ]
    assert [
        match[:2] for match in search(texts, items, MatchSettings(min_item_chars=9))
    ] == [(0, 0)]


def test_searches_large_repetitive_text_within_time_limit():
    start_time = time.process_time()
    ((_, _, start, end, share, edits),) = search(
        ["x " + "0 " * 500_000 + "y"], ["0 " * 150]
    )
    assert (share, edits) == (1, 0) and start <= 2 and end >= 1_000_000
    assert time.process_time() - start_time < 20


def test_passage_does_not_match_across_document_boundary():
    item = prose(random.Random(2), 30)[:60]
    assert search([item[:30], item[30:]], [item]) == []


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_edge_case_rows_are_flagged_independently(spark, set_conf, broadcast_bytes):
    set_conf(BROADCAST_SETTING, broadcast_bytes)
    rng = random.Random(3)
    item = prose(rng, 40)
    clean_text = prose(rng, 60_000)
    benchmark_df = make_df(
        spark,
        "item_id BIGINT, text STRING",
        [(1, item), (1, item), (2, None), (3, ""), (4, "?!")],
    )
    rows = [
        (1, None),
        (2, ""),
        (3, clean_text),
        (4, f"{clean_text} {item.upper()}"),
        (5, item[50:150]),
        (5, "other"),
    ]
    rows += [(None, item.replace(" ", ",\n"))] * 2
    flagged_df = flag_contamination(
        with_conflicting_columns(
            make_documents_df(spark, rows), "Contaminated", "text_hash"
        ),
        benchmark_df,
    )
    assert collect_sorted_tuples(
        flagged_df, "doc_id", "contaminated", "n_leaked_items", "text_hash"
    ) == [
        (doc_id, bool(n_leaks), n_leaks, "theirs")
        for doc_id, n_leaks in [
            (None, 1),
            (None, 1),
            (1, 0),
            (2, 0),
            (3, 0),
            (4, 1),
            (5, 0),
            (5, 1),
        ]
    ]


def test_multi_block_benchmark_reports_all_leaks_with_offsets(spark):
    items = [(n, prose(random.Random(n), 20)) for n in range(4)]
    docs_df = make_documents_df(spark, [(n, f"Zoë… 😀\n{text} !") for n, text in items])
    leaks_df = find_leaks(
        docs_df, make_df(spark, "item_id BIGINT, text STRING", items), block_chars=250
    )
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "start", "`end`") == [
        (n, n, 7, 7 + len(text)) for n, text in items
    ]


def test_multi_block_benchmark_scans_documents_once(spark, tmp_path):
    items = [(n, prose(random.Random(n), 20)[:100]) for n in range(10)]
    make_documents_df(
        spark, [(n, items[n % 10][1]) for n in range(2000)]
    ).write.parquet(str(tmp_path / "docs"))
    docs_df = spark.read.parquet(str(tmp_path / "docs"))
    benchmark_df = make_df(spark, "item_id BIGINT, text STRING", items)
    with measured(spark) as metrics:
        leaks_df = find_leaks(docs_df, benchmark_df, block_chars=100)
    assert metrics.read == 2000
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id") == [
        (n, n % 10) for n in range(2000)
    ]


def test_handles_empty_inputs(spark):
    empty_benchmark_df = make_df(spark, "item_id BIGINT, text STRING", [])
    assert collect_sorted_tuples(
        flag_contamination(
            make_documents_df(spark, [(1, "some text")]), empty_benchmark_df
        ),
        "contaminated",
    ) == [(False,)]
    assert (
        collect_sorted_tuples(
            flag_contamination(make_documents_df(spark, []), empty_benchmark_df)
        )
        == []
    )


def test_rejects_settings_where_qgram_lemma_guarantees_no_overlap():
    with pytest.raises(ValueError, match="share no q-gram"):
        MatchSettings(error_rate=0.2)
