"""Test the pipeline end to end on a corpus with a synthetic case for each stage."""

import random

import pytest

import corpus_pipeline
from signalyard.llm.token_store import TokenStore
from signalyard.workspace import write_table
from tests.builders import make_df
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import make_documents_df, prose, with_conflicting_columns

EXTRA_COLUMNS_SCHEMA = "lang STRING, source STRING"


@pytest.fixture(scope="module")
def item():
    return prose(random.Random(1), 40)


@pytest.fixture
def corpus(spark, tmp_path, item) -> str:
    make_df(spark, "item_id BIGINT, text STRING", [(1, item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus, item):
    rng = random.Random(2)
    clean = [
        (n, prose(rng, 100, lang), lang, "web")
        for n, lang in enumerate(["north", "south", "east"] * 3)
    ]
    clean += [
        (None, prose(rng, 100), None, "web"),
        (9, prose(rng, 60_000), "north", None),
    ]
    low_quality = [
        (20, None, "north", "web"),
        (21, "", None, None),
        (22, "404 …", "north", "web"),
    ]
    low_quality += [
        (
            23,
            " ".join(prose(rng, 50, lang) for lang in ("north", "south", "east")),
            None,
            "web",
        )
    ]
    duplicates = [
        clean[0],
        (30, clean[0][1].upper(), "north", "web"),
        (31, f"{clean[1][1]} mu", "south", "web"),
    ]
    leaks = [(40, f"{prose(rng, 100)} {item}", "north", "web")]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, clean + low_quality + duplicates + leaks, EXTRA_COLUMNS_SCHEMA
        ),
        "row",
        "kept",
        "size",
        "copy",
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = write_table(stage(spark, docs_df, corpus))
        assert result_df.dtypes == docs_df.dtypes
        stage_outputs.append(
            sorted(
                collect_sorted_tuples(
                    docs_df := result_df, "doc_id", "text", "lang", "source"
                ),
                key=repr,
            )
        )
    assert stage_outputs[:3] == [
        sorted(rows, key=repr)
        for rows in (clean + duplicates + leaks, clean + leaks, clean)
    ]
    assert [row for row in stage_outputs[3] if row[3]] == sorted(
        clean[:-1] * 2, key=repr
    )

    written_rows = collect_dicts(corpus_pipeline.write_tokens(spark, docs_df, corpus))
    assert collect_sorted_tuples(
        TokenStore(spark, written_rows[0]["store"]).read(), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_empty_corpus_produces_empty_store(spark, corpus):
    make_documents_df(spark, [], EXTRA_COLUMNS_SCHEMA).write.parquet(
        f"{corpus}/documents.parquet"
    )
    assert collect_sorted_tuples(corpus_pipeline.run(spark, corpus)) == []
