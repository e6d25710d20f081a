"""Test mix targets against an iterative redistribution reference, and emitted copies against those targets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from signalyard.llm.mixing import emit_copies, plan_mix
from tests.builders import make_df
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import make_documents_df, with_conflicting_columns


def allocate_capped_budget(
    sizes: dict, weights: dict, budget: float, cap: float
) -> dict:
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped = {
            source: cap * sizes[source]
            for source in uncapped
            if shares[source] > cap * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def test_excess_budget_is_redistributed_and_copies_meet_targets(spark, any_group_size):
    rng = random.Random(1)
    doc_counts = {"B": 300, "a": 1500, "b": 4000, "z": 900, "é": 500, None: 800}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * rng.randint(5, 15), source)
        for doc_id, source in enumerate(sources)
    ]
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text) // 2
    targets = allocate_capped_budget(
        sizes, dict(zip(doc_counts, [5, 2, 1] * 2, strict=True)), 1.5, 2
    )

    plan_df = plan_mix(
        make_documents_df(spark, rows, "source STRING"),
        [5, 2, 1],
        budget=1.5,
        max_repeats=2,
    )
    assert dict(
        collect_sorted_tuples(plan_df.select("source", "target").distinct())
    ) == pytest.approx(targets)
    copies = collect_dicts(emit_copies(plan_df))
    for source, target in targets.items():
        assert sum(
            row["size"] for row in copies if row["source"] == source
        ) == pytest.approx(target, rel=0.04)
    assert {row["copy"] for row in copies} == {1, 2}

    reordered_plan_df = plan_mix(
        make_documents_df(spark, rows[::-1], "source STRING"),
        [5, 2, 1],
        budget=1.5,
        max_repeats=2,
    )
    assert collect_sorted_tuples(
        reordered_plan_df, "doc_id", "copies"
    ) == collect_sorted_tuples(plan_df, "doc_id", "copies")


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " ", "empty"),
        (3, "a\x0bb", "s"),
        (3, "a\x0bb", "s"),
        (None, "w " * 200_000, None),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows, "source STRING"),
        "size",
        "Rate",
        "weight",
        "copies",
    )
    assert collect_sorted_tuples(
        plan_mix(docs_df, [1], budget=9, max_repeats=3),
        "doc_id",
        "size",
        "target",
        "copies",
        "weight",
    ) == [
        (None, 200_000, 600_000.0, 3, "theirs"),
        (1, 0, 0.0, 0, "theirs"),
        (2, 0, 0.0, 0, "theirs"),
        *[(3, 2, 12.0, 3, "theirs")] * 2,
    ]
    assert (
        collect_sorted_tuples(emit_copies(plan_mix(docs_df.where("false"), [1]))) == []
    )


def test_accepts_weights_by_source_and_custom_size_column(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "", "a", 10), (2, "", "b", 10), (3, "", "c", 10)],
        "source STRING, tokens INT",
    )
    weights_df = make_df(
        spark,
        "source STRING, weight INT",
        [("a", 1), ("a", 1), ("b", 1), ("absent", 7)],
    )
    assert collect_sorted_tuples(
        emit_copies(plan_mix(docs_df, weights_df, size=F.col("tokens"))), "doc_id"
    ) == [(1,), (1,), (2,)]
