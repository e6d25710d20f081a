"""Quality filtering using heuristic text statistics and a calibrated classifier over hashed n-grams."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate
from signalyard.llm.arrays import (
    Texts,
    Words,
    run_start_mask,
    hash_buckets,
    mix64,
    counts_to_offsets,
    offsets_to_row_indices,
    duplicate_mask,
    row_sums,
    run_offsets,
    split_batches,
    window_hashes,
    window_starts,
)
from signalyard.llm.frames import (
    Columns,
    annotate,
    map_batches,
    deterministic_uniform,
    text_or_empty,
)
from signalyard.llm.logistic import SparseRows, fit_logistic, log_loss, sigmoid
from signalyard.workspace import write_and_measure, write_table

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8

_WORD_ORDERS = (1, 2)
_CHARACTER_ORDERS = (2, 3, 4)

# Each n-gram type has its own range of hash buckets; the bias term comes last.
_BUCKET_BITS = 16
_BIAS_INDEX = (len(_WORD_ORDERS) + len(_CHARACTER_ORDERS)) << _BUCKET_BITS

# Feature value = count / (total n-grams of that type + pseudo-count), which avoids overconfidence on short texts.
_PSEUDO_COUNT = 20

_STATISTICS_SCHEMA = "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT"


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over hashed n-grams. The last entry of ``weights`` is the bias."""

    weights: np.ndarray

    def margins(
        self, texts: Texts, words: Words, word_hashes: np.ndarray
    ) -> np.ndarray:
        """Return the log-odds that each text is high quality."""
        return self.weights[_BIAS_INDEX] + sum(
            row_sums(self.weights[features], offsets)
            / (np.diff(offsets) + _PSEUDO_COUNT)
            for features, offsets in _hash_ngrams(texts, words, word_hashes)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 10_000,
    calibration_fraction: float = 0.2,
    l2: float = 1e-5,
    shard_bytes: int = 32 * 1024 * 1024,
) -> QualityModel:
    """Train a quality classifier from ``labels``, a DataFrame of ``doc_id`` and ``quality`` (1 = good, 0 = bad).

    At most ``max_rows`` labelled documents are sampled by a hash of their id. Of these, ``calibration_fraction`` is
    held out to calibrate the margins with Platt scaling, and a single logistic regression is fitted to the rest.
    ``shard_bytes`` sets the amount of text per task and does not affect the result.

    Null labels and ids are ignored. If an id has several labels they are averaged, and if it has several texts the
    lexicographically smallest is used. With no labels, the model predicts a probability of 0.5 for every text.
    """
    examples = _sample_training_examples(docs, labels, max_rows).withColumn(
        "held_out", deterministic_uniform("doc_id", seed=1) < calibration_fraction
    )
    examples, metrics = write_and_measure(
        examples,
        n_rows="count_if(NOT held_out)",
        size="nvl(sum(IF(held_out, 0, octet_length(text))), 0)",
    )
    num_shards = max(math.ceil(metrics.size / shard_bytes), 1)
    train_examples = (
        examples.where("NOT held_out")
        .repartition(num_shards)
        .sortWithinPartitions("doc_id")
    )
    fit = partial(
        fit_logistic, n_rows=metrics.n_rows, prior=np.zeros(_BIAS_INDEX + 1), l2=l2
    )
    if num_shards == 1:
        weights = _sum_over_partitions(
            train_examples,
            lambda batches: fit(
                partial(log_loss, list(map(_extract_features, split_batches(batches))))
            ),
        )[:-1]
    else:
        train_features = _materialize_features(train_examples)
        weights = fit(
            lambda current_weights: _sum_over_partitions(
                train_features,
                lambda batches: log_loss(
                    map(_to_sparse_rows, batches), current_weights
                ),
            )
        )
    return _calibrate(QualityModel(weights), examples.where("held_out"))


def classify_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add full-text statistics, ``quality_probability``, ``base_failed`` and ``kept`` to each document.

    The statistics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters in
    :data:`SYMBOLS`; ``n_dup_lines``, the lines that contain a word and duplicate an earlier line; and
    ``n_repeat_words``, the words covered by an eight-word window that occurs more than once in the text. A text fails
    the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` percent repeated words.
    Otherwise it is kept if its probability is at least ``min_probability``.

    All statistics are 0 for a null or empty text. Each input row is returned exactly once, and the added columns
    overwrite existing columns of the same name.
    """

    def score_texts(column: pa.Array) -> Columns:
        parsed = _parse_texts(column)
        return *_compute_text_statistics(*parsed), sigmoid(model.margins(*parsed))

    scored_docs = annotate(
        docs, score_texts, f"{_STATISTICS_SCHEMA}, quality_probability DOUBLE"
    )
    fails_base_rules = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    meets_threshold = F.col("quality_probability") >= min_probability
    return scored_docs.withColumns(
        {"base_failed": fails_base_rules, "kept": ~fails_base_rules & meets_threshold}
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    mean_labels = aggregate(
        labels.where("quality IS NOT NULL"), ["doc_id"], quality="avg(double(quality))"
    )
    matched_labels = mean_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        deterministic_uniform("doc_id", seed=0), "doc_id"
    ).limit(max_rows)
    labelled_texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return aggregate(labelled_texts, ["doc_id", "quality"], text="min(text)")


def _sum_over_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Sum the per-partition vectors from ``partition_fn``: one entry per weight, optionally followed by the loss."""

    def emit_nonzero_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        vector = partition_fn(batches)
        yield np.flatnonzero(vector), vector[vector != 0]

    sums = aggregate(
        map_batches(df, emit_nonzero_entries, "entry INT, value DOUBLE"),
        ["entry"],
        value="sum(value)",
    ).toArrow()
    return np.bincount(
        sums["entry"].to_numpy(), sums["value"].to_numpy(), _BIAS_INDEX + 2
    ).astype(np.float64)


def _materialize_features(examples: DataFrame) -> DataFrame:
    def featurize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for *flat_arrays, offsets, targets in map(
            _extract_features, split_batches(batches)
        ):
            yield *(
                pa.LargeListArray.from_arrays(offsets, values) for values in flat_arrays
            ), targets

    return write_table(
        map_batches(
            examples,
            featurize_partition,
            "features ARRAY<INT>, amounts ARRAY<FLOAT>, quality DOUBLE",
        )
    )


def _to_sparse_rows(batch: pa.RecordBatch) -> SparseRows:
    features, values, quality = batch.columns
    offsets = counts_to_offsets(features.value_lengths().to_numpy())
    return SparseRows(
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
        offsets,
        quality.to_numpy(),
    )


def _calibrate(model: QualityModel, held_out: DataFrame) -> QualityModel:
    """Apply Platt scaling: fit a slope and intercept to the held-out margins and fold them into the weights."""
    scored = annotate(
        held_out, lambda column: [model.margins(*_parse_texts(column))], "margin DOUBLE"
    )
    table = scored.select("margin", "quality").toArrow()
    margins = table["margin"].to_numpy()
    labels = table["quality"].to_numpy()
    num_positive = labels.sum()
    num_negative = (1 - labels).sum()
    targets = labels * (num_positive + 1) / (num_positive + 2) + (1 - labels) / (
        num_negative + 2
    )
    values = np.column_stack([margins, np.ones(len(margins))]).ravel()
    rows = SparseRows(
        np.tile([0, 1], len(margins)), values, np.arange(0, len(values) + 1, 2), targets
    )
    slope, intercept = fit_logistic(
        partial(log_loss, [rows]),
        len(margins),
        np.array([1.0, 0]),
        1 / (len(margins) + 1),
    )
    weights = slope * model.weights
    weights[_BIAS_INDEX] += intercept
    return QualityModel(weights)


def _parse_texts(column: pa.Array) -> tuple[Texts, Words, np.ndarray]:
    texts = Texts.of(column)
    words = texts.words()
    return texts, words, texts.hashes(words)


def _hash_ngrams(
    texts: Texts, words: Words, word_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the feature indices of all occurrences and their per-text offsets."""
    characters = texts.code_points()
    ngram_types = [(word_hashes, words.offsets, n) for n in _WORD_ORDERS] + [
        (*characters, n) for n in _CHARACTER_ORDERS
    ]
    for type_index, (tokens, token_offsets, order) in enumerate(ngram_types):
        starts, offsets = window_starts(token_offsets, order)
        yield hash_buckets(window_hashes(tokens, order)[starts], _BUCKET_BITS) + (
            type_index << _BUCKET_BITS
        ), offsets


def _extract_features(examples: pa.RecordBatch) -> SparseRows:
    """Convert each ``text`` to a sparse feature vector with unique indices, using ``quality`` as the target."""
    flat_indices = [np.arange(len(examples)) * (_BIAS_INDEX + 1) + _BIAS_INDEX]
    feature_values = [np.ones(len(examples))]
    for features, offsets in _hash_ngrams(*_parse_texts(examples["text"])):
        row_indices = offsets_to_row_indices(offsets)
        occurrences = np.sort(row_indices * (_BIAS_INDEX + 1) + features)
        runs = run_offsets(occurrences)
        flat_indices.append(occurrences[runs[:-1]])
        feature_values.append(
            np.diff(runs) / (np.diff(offsets) + _PSEUDO_COUNT)[row_indices[runs[:-1]]]
        )
    order = np.argsort(np.concatenate(flat_indices), kind="stable")
    row_indices, feature_indices = np.divmod(
        np.concatenate(flat_indices)[order], _BIAS_INDEX + 1
    )
    values = np.concatenate(feature_values)[order].astype(np.float32)
    return SparseRows(
        feature_indices.astype(np.int32),
        values,
        counts_to_offsets(np.bincount(row_indices)),
        examples["quality"].to_numpy(),
    )


def _compute_text_statistics(
    texts: Texts, words: Words, word_hashes: np.ndarray
) -> Columns:
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return (
        np.diff(words.offsets),
        row_sums(texts.in_word() & texts.starts_character(), texts.offsets, np.int64),
        row_sums(is_symbol.take(texts.data), texts.offsets, np.int64),
        _count_duplicate_lines(texts, words),
        _count_repeated_words(words, word_hashes),
    )


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(texts.data != ord("\n"))
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    row_indices = offsets_to_row_indices(lines.offsets)[has_word]
    line_hashes = texts.hashes(lines)[has_word]
    order = np.lexsort((line_hashes, row_indices))
    return np.bincount(
        row_indices[~run_start_mask(row_indices, line_hashes[order])],
        minlength=len(words.offsets) - 1,
    )


def _count_repeated_words(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    starts, offsets = window_starts(words.offsets, REPEAT_WINDOW_WORDS)
    duplicate_starts = starts[
        duplicate_mask(
            window_hashes(word_hashes, REPEAT_WINDOW_WORDS)[starts]
            ^ mix64(offsets_to_row_indices(offsets))
        )
    ]
    is_repeated = np.zeros(len(word_hashes), bool)
    for position in range(REPEAT_WINDOW_WORDS):
        is_repeated[duplicate_starts + position] = True
    return row_sums(is_repeated, words.offsets, np.int64)
