"""Ready-made jobs that apply each operator to a corpus: a folder of Parquet tables named like ``documents.parquet``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import (
    decontamination,
    language_id,
    lm_scoring,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    repeated_spans,
    token_alignment,
    token_store,
    urls,
)
from signalyard.llm.lattice import Vocabulary
from signalyard.llm.urls import UrlRule
from signalyard.workspace import new_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

QUERY_SPACING = 50
NUM_NEIGHBOURS = 5

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Hostname keywords that indicate advertising, adult content, gambling, pharmacy spam or link farms.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, corpus: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item."""
    docs, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    flagged = decontamination.flag_contamination(docs, benchmark)
    return flagged.select(
        "doc_id", "contaminated", "n_leaked_items", "leaked_share", "leak_edits"
    )


def store_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a token store to the shared folder and return each document's read-back checksum and the store path."""
    path = new_folder(docs.sparkSession, "tokens")
    tokenizer = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    store = token_store.write_token_store(
        docs, path, tokenizer, end_id=END_ID, by_stem=True
    )
    return store.checksums().withColumn("store", F.lit(path))


def token_checksums(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Store all documents as token ids and return each document's location and read-back checksum."""
    return store_tokens(read_table(spark, corpus, "documents"), tokenizer_dir).drop(
        "store"
    )


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by its minimum id (the document to keep)."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, corpus, "documents")
    ).drop("text_hash")


def repeated_span_removal(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a checksum of the remainder."""
    deduplicated = repeated_spans.remove_repeated_spans(
        read_table(spark, corpus, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "bigint(nvl(octet_length(text), 0) - octet_length(kept_bytes)) AS n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def language_model_scores(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document under subword and word language models, holding out 10% of documents from training."""
    vocabulary = Vocabulary.from_sentencepiece(
        tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return lm_scoring.score_documents(
        read_table(spark, corpus, "documents"), vocabulary, in_fold(0, 10)
    )


def quality_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return text statistics and the predictions of a classifier trained on the corpus's quality labels."""
    docs = read_table(spark, corpus, "documents").select("doc_id", "text")
    model = quality.train_quality_model(docs, read_table(spark, corpus, "labels"))
    return quality.classify_quality(docs, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict the primary language of each document, holding out 25% of documents from training."""
    docs = read_table(spark, corpus, "documents").withColumn("held_out", in_fold(2, 4))
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.where("NOT held_out"))
    )
    n_languages = "bigint(size(lang_shares)) AS n_languages"
    return predictions.selectExpr(
        "doc_id", "held_out", "lang_pred", "lang_score AS score", n_languages
    )


def url_verdicts(
    spark: SparkSession, corpus: str, seeds: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to its host's propagated trust and distrust.

    ``seeds`` labels a subset of ``host`` names as ``trusted`` or not. By default it is derived from the URL rules and
    hostname keywords.
    """
    pages = read_table(spark, corpus, "pages")
    seeds = (
        urls.build_seeds_from_rules(pages, URL_RULES, BLOCKED_HOST_WORDS)
        if seeds is None
        else seeds
    )
    scores = urls.propagate_trust(urls.build_host_edges(pages), seeds)
    classified = urls.classify_pages(pages, URL_RULES, scores)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        docs, SOURCE_WEIGHTS, budget=MIX_BUDGET, max_repeats=MAX_REPEATS
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    mix_plan = plan_default_mix(read_table(spark, corpus, "documents"))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def tokenizer_agreement(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report the corpus frequency of their links."""
    files = (
        tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER_FILE, PIECE_MODEL_FILE)
    )
    aligned = token_alignment.align_tokens(
        read_table(spark, corpus, "documents"), *files
    )
    joined = aligned.checksums().join(aligned.link_support().drop("doc_id"), "row_id")
    return joined.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def nearest_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours by cosine similarity for every 50th id."""
    embeddings = read_table(spark, corpus, "embeddings")
    return neighbours.build_index(embeddings).search(
        embeddings.where(f"vec_id % {QUERY_SPACING} = 0"), NUM_NEIGHBOURS
    )
