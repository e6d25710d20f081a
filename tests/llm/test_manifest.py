"""Test the Merkle manifest against a plain Python reference. Documents and their corruptions are synthetic."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from signalyard.llm.frames import BROADCAST_SETTING
from signalyard.llm.id_bitmaps import build_id_bitmaps
from signalyard.llm.manifest import (
    TreeFormat,
    audit_copy,
    build_manifest,
    verify_documents,
)
from signalyard.operators.ordered import GROUP_ROWS_SETTING
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns
from tests.llm.merkle_model import digest, fold, leaf_of, build_expected_manifest

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
)


def make_corpus(
    doc_counts: dict[str | None, int], ids: range = range(-20_000, 20_000)
) -> list[dict]:
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        {
            "doc_id": doc_id,
            "source": source,
            "lang": "xx",
            "n_chars": doc_id % 7,
            "text": f"line é\n{doc_id}",
        }
        for doc_id, source in zip(
            random.Random(0).sample(ids, len(sources)), sources, strict=True
        )
    ]


def test_manifest_matches_hand_computed_example(spark):
    rows = [
        {"doc_id": doc_id, "source": "s", "text": "é"} for doc_id in (10, 9, -1, 11)
    ]
    a, b, c, d = (
        digest(f"{len(doc_id)}:{doc_id}1:s--2:é") for doc_id in ("-1", "9", "10", "11")
    )
    root = digest(digest(a, b, c), digest(d))
    manifest_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(build_manifest(make_df(spark, DOCUMENTS_SCHEMA, rows)))
    }
    assert {(row["subroot"], row["root"]) for row in manifest_by_id.values()} == {
        (root, root)
    }
    assert manifest_by_id[9]["proof"] == [
        {"before": a, "after": c},
        {"before": "", "after": digest(d)},
    ]
    assert manifest_by_id[11]["proof"] == [
        {"before": "", "after": ""},
        {"before": digest(a, b, c), "after": ""},
    ]


@pytest.mark.parametrize(
    "tree",
    [TreeFormat(), TreeFormat(tile_levels=2), TreeFormat(fan_out=2, tile_levels=3)],
)
def test_handles_edge_case_source_sizes_and_names(spark, tree):
    sources = [None, "", "a", "B", "é", "￿", "\U0001f600", "aa", "b", "z", "y"]
    rows = make_corpus(
        dict(zip(sources, [1, 2, 3, 4, 9, 10, 27, 82, 243, 244, 730], strict=True))
    )
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(5),
        "node",
        "rank",
        "tree",
        "leaf",
        "words",
        "base",
    )
    assert_same_rows(
        collect_dicts(build_manifest(docs_df, tree)),
        build_expected_manifest(rows, tree.fan_out),
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {BROADCAST_SETTING: "0", GROUP_ROWS_SETTING: "3"}],
    ids=["small", "large"],
)
def test_handles_edge_case_rows(spark, set_conf, limits):
    for name, value in limits.items():
        set_conf(name, value)
    boundary_ids = (
        -(2**63),
        -4097,
        -4096,
        -65,
        -64,
        -1,
        0,
        63,
        64,
        4095,
        4096,
        2**63 - 1,
    )
    rows = [
        *make_corpus({"sparse": 30, "other": 2}, range(2**62)),
        *({"doc_id": doc_id, "source": "edges", "text": ""} for doc_id in boundary_ids),
        *(
            {"doc_id": doc_id, "text": text}
            for doc_id in (None, 7, 9000)
            for text in ("a", "a", "b", None)
        ),
        *({"doc_id": doc_id} for doc_id in (3, 8, 5000, 20_000)),
        {"doc_id": 1, "source": "edges", "lang": "-", "text": "long " * 400_000},
    ]
    assert_same_rows(
        collect_dicts(
            build_manifest(make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3))
        ),
        build_expected_manifest(rows),
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    (row,) = collect_dicts(
        build_manifest(make_df(spark, DOCUMENTS_SCHEMA, make_corpus({"s": 1})))
    )
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof"] == []
    assert collect_dicts(build_manifest(make_df(spark, DOCUMENTS_SCHEMA, []))) == []


def test_bitmaps_store_only_nonzero_words(spark):
    ids_df = make_df(
        spark,
        "doc_id BIGINT, source STRING",
        [(doc_id, "s") for doc_id in (0, 2, 130, 2**40 + 64)],
    )
    assert collect_sorted_tuples(
        build_id_bitmaps(ids_df),
        "container",
        "base",
        "mask",
        "words",
        "directory",
        "is_crowded",
    ) == [
        (0, 0, 0b101, [0b101, 0b100], [0, 2, 3], False),
        (2**28, 3, 0b10, [1], [0, 1], False),
    ]


def test_audit_flags_exactly_the_modified_copies(spark):
    rows = make_corpus({"a": 20, None: 5, "c": 1})
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "my copy", F.expr("IF(doc_id % 2 = 0, upper(text), text)")
    )
    rows_by_id = {row["doc_id"]: row for row in rows}
    for audit_row in collect_dicts(audit_copy(docs_df, {"text": "my copy"})):
        row = rows_by_id.pop(audit_row["doc_id"])
        copy = row if row["doc_id"] % 2 else row | {"text": row["text"].upper()}
        assert audit_row["folded_root"] == fold(leaf_of(copy), audit_row["proof"])
        assert audit_row["verified"] == (copy is row)
    assert not rows_by_id


def test_forged_manifest_fails_verification(spark):
    rows = make_corpus({"a": 10, "b": 3}, range(13))
    manifest_df = build_manifest(make_df(spark, DOCUMENTS_SCHEMA, rows))
    root = build_expected_manifest(rows)[0]["root"]
    tampered_row = rows[0] | {"lang": None}
    unmatched_row = {"doc_id": 99}
    forged_df = manifest_df.replace(leaf_of(rows[0]), leaf_of(tampered_row), "leaf")
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [tampered_row, *rows[1:], unmatched_row]),
        "leaf",
    )
    result_df = verify_documents(docs_df, forged_df, root)
    assert result_df.count() == 14
    assert collect_sorted_tuples(result_df.where("NOT verified"), "doc_id") == [
        (tampered_row["doc_id"],),
        (99,),
    ]


def test_sample_corpus_manifest_matches_reference(spark, sample):
    path = sample / "documents.parquet"
    expected = build_expected_manifest(pq.read_table(path).to_pylist())
    assert_same_rows(
        collect_dicts(build_manifest(spark.read.parquet(str(path)))), expected
    )


@pytest.mark.parametrize(
    "settings",
    [{"fan_out": 1}, {"tile_levels": 0}, {"tile_levels": 11}, {"fields": ()}],
)
def test_rejects_invalid_tree_format(settings):
    with pytest.raises(ValueError):
        TreeFormat(**settings)
