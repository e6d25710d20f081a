"""Test the built-in jobs on the sample corpus against reference SQL and the corpus's ground-truth labels."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from signalyard.llm import jobs, jobs_sql, quality
from tests.compare import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def database(sample):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample}/{table}.parquet'"
            )
        yield connection


def assert_matches_sql(rows: list[dict], database, sql: str) -> None:
    expected = database.sql(sql).to_arrow_table()
    assert_same_rows(
        ({name: row[name] for name in expected.column_names} for row in rows),
        expected.to_pylist(),
    )


def test_near_duplicate_groups(spark, sample, database):
    rows = collect_dicts(jobs.near_duplicate_groups(spark, str(sample)))
    assert_matches_sql(rows, database, jobs_sql.NEAR_DUPLICATE_GROUPS)


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample, database
):
    leaks = database.sql(
        "SELECT doc_id FROM documents AS d JOIN benchmark AS b ON contains(d.text, b.text)"
    ).fetchall()
    rows = collect_dicts(jobs.benchmark_contamination(spark, str(sample)))
    assert (
        {(row["doc_id"],) for row in rows if row["contaminated"]} == set(leaks) != set()
    )


def test_url_verdicts(spark, sample, database):
    rows = collect_dicts(jobs.url_verdicts(spark, str(sample)))
    assert_matches_sql(rows, database, jobs_sql.URL_RULE_MATCHES)
    for row in rows:
        if row["rule"] is None:
            assert (row["verdict"] == "block") == any(
                word in row["host"] for word in jobs.BLOCKED_HOST_WORDS
            )


def test_quality_verdicts(spark, sample, database):
    rows = collect_dicts(jobs.quality_verdicts(spark, str(sample)))
    assert_matches_sql(rows, database, jobs_sql.TEXT_STATISTICS)
    labels = dict(database.sql("SELECT doc_id, quality FROM labels").fetchall())
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) > 0.98


def test_quality_model_accuracy_on_held_out_documents(spark, sample):
    docs_df, labels_df = (
        jobs.read_table(spark, str(sample), name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(docs_df, labels_df.where(~jobs.in_fold(0, 3)))
    held_out_df = quality.classify_quality(
        docs_df.join(labels_df.where(jobs.in_fold(0, 3)), "doc_id"), model
    )
    rows = collect_dicts(held_out_df.where("NOT base_failed").select("kept", "quality"))
    assert {row["quality"] for row in rows} == {0, 1}
    assert np.mean([row["kept"] == row["quality"] for row in rows]) > 0.95


def test_language_model_scores(spark, sample, database):
    rows = collect_dicts(jobs.language_model_scores(spark, str(sample)))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0)
        for row in rows
    )
    database.register(
        "held_out",
        pa.table({"doc_id": [row["doc_id"] for row in rows if row["held_out"]]}),
    )
    assert_matches_sql(rows, database, jobs_sql.WORD_MODEL_SCORES)


def test_language_id_accuracy_on_held_out_documents(spark, sample, database):
    languages = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    held_out = [
        row
        for row in collect_dicts(jobs.document_languages(spark, str(sample)))
        if row["held_out"]
    ]
    assert (
        np.mean([row["lang_pred"] == languages[row["doc_id"]] for row in held_out])
        > 0.98
    )
