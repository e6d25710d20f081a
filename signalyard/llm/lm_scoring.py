"""Document scoring with a subword lattice model and a word unigram baseline.

Pieces never span whitespace, so a document's lattice is the product of its words' lattices and each distinct word is
scored once. The full word table grows with the corpus and stays distributed. Only a fixed number of the most frequent
words is sent to every task. This resolves most tokens without a shuffle and removes the hot keys from the join that
looks up the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate, extend, select
from signalyard.llm.arrays import (
    counts_to_offsets,
    row_sums,
    split_batches,
    split_words,
)
from signalyard.llm.frames import Columns, annotate, map_batches, text_or_empty
from signalyard.llm.lattice import Lattice, Vocabulary
from signalyard.workspace import write_and_measure, write_table

_COUNT_BATCH_BYTES = 8 * 1024 * 1024

# Per-token columns that are summed for each document.
_TERMS = ("n_known", "base_score", "score")

# Prior probability of the end-of-text token.
_END_PRIOR = 1e-3


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    *,
    em_rounds: int = 1,
    prior_pieces: float = 10_000,
    smoothing: float = 0.1,
    frequent_words: int = 200_000,
) -> DataFrame:
    """Score every document, training on the rows that are not ``held_out``.

    Tokens are the ASCII-lowercased words plus one end token. ``score`` is the log10 of the marginal probability over
    all segmentations into ``vocabulary`` pieces, times the end token's probability. The set of pieces is fixed. Their
    weights are initialised from the vocabulary's scores, which act as a prior of ``prior_pieces`` pseudo-counts, and
    are adapted to the corpus by ``em_rounds`` of expectation-maximisation; 0 leaves them unchanged.
    ``base_score`` is the log10 probability under a word unigram model with additive ``smoothing``. Texts and words are
    never truncated, and are scored in log space to avoid underflow.

    Returns one row per input row, including duplicates: ``doc_id``, ``held_out`` (null counts as false), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``. Other columns are ignored.
    A null or empty text has only the end token. With no training rows, all tokens are unknown and the prior is used.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    n_end_tokens = rows.where("NOT held_out").count()
    word_counts = aggregate(
        map_batches(rows, _count_words, "text STRING, n BIGINT"), ["text"], n="sum(n)"
    )
    words, train_stats = write_and_measure(
        word_counts, tokens="nvl(sum(n), 0)", distinct="count_if(n > 0)"
    )
    vocabulary, end_prob = _adapt_vocabulary(
        vocabulary, words.where("n > 0"), n_end_tokens, em_rounds, prior_pieces
    )

    train_tokens = train_stats.tokens + n_end_tokens
    denom = train_tokens + smoothing * (train_stats.distinct + (n_end_tokens > 0) + 1)
    scored = annotate(
        words,
        lambda col: [Lattice(col, vocabulary).log_likelihoods() / math.log(10)],
        "score DOUBLE",
    )
    terms = write_table(
        extend(
            scored,
            n_known="IF(n > 0, 1D, 0D)",
            base_score=f"log10((n + {smoothing}D) / {denom}D)",
        )
    )
    return select(
        _sum_terms(rows, terms, frequent_words),
        "doc_id",
        "held_out",
        n_tokens="n_words + 1",
        n_known=f"bigint(n_known) + {int(n_end_tokens > 0)}",
        train_tokens=f"{train_tokens}L",
        base_score=f"base_score + {math.log10((n_end_tokens + smoothing) / denom)}D",
        score=f"score + {math.log10(end_prob)}D",
    )


def _dictionary_encode_words(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct words, each token's dictionary index, and per-text token offsets."""
    words, offsets = split_words(pc.ascii_lower(batch["text"]))
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each batch's words with their training counts. Words that occur only in held-out texts get 0."""
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        dictionary, tokens, offsets = _dictionary_encode_words(batch)
        is_train = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
        )
        yield dictionary, np.bincount(tokens[is_train], minlength=len(dictionary))


def _adapt_vocabulary(
    vocabulary: Vocabulary,
    words: DataFrame,
    n_end_tokens: int,
    em_rounds: int,
    prior_pieces: float,
) -> tuple[Vocabulary, float]:
    """Re-estimate piece weights with EM. Return the vocabulary and end-token probability, which together sum to 1."""
    prior = np.append(
        np.exp(vocabulary.log_probabilities) * (1 - _END_PRIOR), _END_PRIOR
    )
    probabilities = prior
    for _ in range(em_rounds):
        expected = _expected_piece_counts(
            replace(vocabulary, log_probabilities=np.log(probabilities[:-1])), words
        )
        counts = prior_pieces * prior + np.append(expected, n_end_tokens)
        probabilities = counts / counts.sum()
    return replace(vocabulary, log_probabilities=np.log(probabilities[:-1])), float(
        probabilities[-1]
    )


def _expected_piece_counts(vocabulary: Vocabulary, words: DataFrame) -> np.ndarray:
    vocab_size = len(vocabulary.log_probabilities)

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size)
        for batch in split_batches(batches):
            counts += Lattice(batch["text"], vocabulary).expected_counts(
                batch["n"].to_numpy()
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = aggregate(
        map_batches(words, e_step, "piece BIGINT, uses DOUBLE"),
        ["piece"],
        uses="sum(uses)",
    ).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), vocab_size
    )


def _sum_terms(docs: DataFrame, terms: DataFrame, frequent_words: int) -> DataFrame:
    """Return each document's ``n_words`` and the sums of its per-word ``terms``."""
    frequent = (
        terms.where("octet_length(text) <= 128")
        .orderBy(F.desc("n"), "text")
        .limit(frequent_words)
        .toArrow()
    )
    lookup_keys = frequent["text"].combine_chunks()
    # The extra column of zeros is the default for words missing from the lookup table.
    lookup_values = np.array(
        [np.append(frequent[name].to_numpy(), 0) for name in _TERMS]
    )

    def sum_frequent_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            dictionary, tokens, offsets = _dictionary_encode_words(batch)
            lookup_indices = (
                pc.index_in(dictionary, lookup_keys)
                .fill_null(len(lookup_keys))
                .to_numpy()[tokens]
            )
            is_rare = lookup_indices == len(lookup_keys)
            rare_offsets = counts_to_offsets(
                row_sums(is_rare, offsets, np.int64)
            ).astype(np.int32)
            rare_words = pa.ListArray.from_arrays(
                rare_offsets, dictionary.take(tokens[is_rare])
            )
            sums = [row_sums(term[lookup_indices], offsets) for term in lookup_values]
            yield batch["doc_id"], batch["held_out"], np.diff(
                offsets
            ), rare_words, *sums

    columns = [
        "doc_id BIGINT, held_out BOOLEAN, n_words BIGINT, rare ARRAY<STRING>",
        *(f"{t} DOUBLE" for t in _TERMS),
    ]
    frequent_sums = map_batches(docs, sum_frequent_terms, ", ".join(columns))
    # Materialise the generated row ids so that they stay stable across reads.
    partial = write_table(extend(frequent_sums, row="monotonically_increasing_id()"))
    rare_terms = select(partial, "row", text="explode(rare)").join(terms, "text")
    rare_sums = aggregate(
        rare_terms, ["row"], **{f"rare_{name}": f"sum({name})" for name in _TERMS}
    )
    return extend(
        partial.join(rare_sums, "row", "left"),
        **{name: f"{name} + nvl(rare_{name}, 0)" for name in _TERMS},
    )
