"""Corpus pipeline: language filtering, deduplication, decontamination, source mixing and tokenization.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory. Stage output is
checkpointed as Parquet in the shared directory, so losing an executor recomputes at most part of one stage.

Stages never truncate text, and empty input produces empty output. Ties are broken by the lowest id or the first name.
All stages except the last preserve their input columns, even those whose names collide with an operator's columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import jobs
from signalyard.llm.decontamination import flag_contamination
from signalyard.llm.language_id import identify_languages, train_language_model
from signalyard.llm.mixing import emit_copies
from signalyard.llm.near_duplicates import drop_near_duplicates
from signalyard.workspace import write_table

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose top language score is below ``MIN_LANGUAGE_SCORE``.

    The model is trained on documents with a ``lang`` label. With no labels, only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _unpack_rows(
        identify_languages(_pack_rows(docs), model).where(
            F.col("lang_score") >= MIN_LANGUAGE_SCORE
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words or a null id are not clustered."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a passage from the corpus benchmark. Null and empty texts are kept."""
    flagged_df = flag_contamination(
        _pack_rows(docs), jobs.read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_rows(flagged_df.where("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target share. Copies keep their id."""
    return _unpack_rows(emit_copies(jobs.plan_default_mix(_pack_rows(docs, "source"))))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including copies, as token ids. Return each row's location and checksum, and the store path."""
    return jobs.store_tokens(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty token store."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns and nest the full row in a struct, so the operator cannot overwrite it."""
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("row"))


def _unpack_rows(df: DataFrame) -> DataFrame:
    return df.select("row.*")
