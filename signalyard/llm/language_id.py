"""Language identification for documents that may mix languages.

Each word is assumed to come from one language, with a likelihood given by its byte n-grams. Expectation-maximisation
estimates each document's mixture proportions, and an additional language is selected only if it improves the
likelihood by more than a penalty. Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of
Multilingual Documents", 2014.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.sql import aggregate
from signalyard.llm.arrays import (
    SLICE_BYTES,
    Texts,
    expand_ranges,
    hash_buckets,
    counts_to_offsets,
    row_sums,
    split_batches,
)
from signalyard.llm.frames import Columns, annotate, map_batches, text_or_empty

UNDETERMINED = "und"

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS

# Maximum number of languages whose dense tables a task holds at once. Larger models also use smaller text slices.
_LANGUAGES_PER_BATCH = 32

# Each byte appears in two bigrams, three trigrams and four 4-grams, but should count as a single observation.
_NGRAMS_PER_BYTE = 9

# Clip the log-likelihood ratio so that no single word rules out a language: names and loanwords can appear anywhere.
_MIN_LOG_RATIO = -12.0

_EM_STEPS = 15

_SCHEMA = "lang_pred STRING, lang_score DOUBLE, lang_shares MAP<STRING, DOUBLE>"


@dataclass(frozen=True)
class LanguageModel:
    """Sparse n-gram model: the observed ``buckets`` and their ``log_probabilities`` for any number of ``languages``.

    All other n-grams have the log-probability ``unseen``. Each language takes at most 384 KiB; rare ones take less.
    """

    languages: list[str]
    buckets: list[np.ndarray]
    log_probabilities: list[np.ndarray]
    unseen: float

    def word_likelihoods(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return language-by-word likelihoods, relative to each word's best language, and per-text word offsets."""
        ngrams, letter_offsets, word_offsets = _hash_char_ngrams(column)
        by_letter = (
            sum(table.take(buckets, axis=0) for buckets in ngrams)
            for table in self._dense_tables()
        )
        by_word = np.concatenate(
            [
                row_sums(np.ascontiguousarray(block.T), letter_offsets)
                for block in by_letter
            ]
        )
        by_word /= _NGRAMS_PER_BYTE
        return (
            np.exp(np.maximum(by_word - by_word.max(axis=0), _MIN_LOG_RATIO)),
            word_offsets,
        )

    def _dense_tables(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.languages), _LANGUAGES_PER_BATCH):
            block = range(start, min(start + _LANGUAGES_PER_BATCH, len(self.languages)))
            table = np.full((_BUCKETS, len(block)), self.unseen, np.float32)
            for lang_idx in block:
                table[self.buckets[lang_idx], lang_idx - start] = (
                    self.log_probabilities[lang_idx]
                )
            yield table


def train_language_model(
    labelled: DataFrame, *, smoothing: float = 0.01
) -> LanguageModel:
    """Train on the n-gram counts of every ``text`` with a non-null ``lang``. Rows are not deduplicated.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all n-grams. Languages
    whose texts contain no letters are omitted from the model.
    """
    rows = labelled.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    partial_counts = map_batches(
        rows, _count_ngrams, "lang STRING, bucket INT, n BIGINT"
    )
    totals = aggregate(partial_counts, ["lang", "bucket"], n="sum(n)")
    counts_by_lang = (
        aggregate(totals, ["lang"], seen="collect_list(struct(bucket, n))")
        .toArrow()
        .sort_by("lang")
    )
    buckets = []
    log_probabilities = []
    min_prob = smoothing / _BUCKETS
    for bucket_counts in counts_by_lang["seen"]:
        bucket_ids, counts = (
            column.to_numpy() for column in bucket_counts.values.flatten()
        )
        buckets.append(bucket_ids.astype(np.uint16))
        log_probabilities.append(
            np.log((1 - smoothing) * counts / counts.sum() + min_prob).astype(
                np.float32
            )
        )
    return LanguageModel(
        counts_by_lang["lang"].to_pylist(), buckets, log_probabilities, np.log(min_prob)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals: dict[str, np.ndarray] = {}

    def flush_counts(language: str) -> Columns:
        buckets = np.flatnonzero(counts := totals.pop(language))
        return pa.repeat(language, len(buckets)), buckets, counts[buckets]

    for batch in split_batches(batches):
        for language in batch["lang"].unique().to_pylist():
            ngrams, _, _ = _hash_char_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            totals[language] = sum(
                (np.bincount(ids, minlength=_BUCKETS) for ids in ngrams),
                totals.pop(language, 0),
            )
            if len(totals) > _LANGUAGES_PER_BATCH:
                yield flush_counts(next(iter(totals)))
    yield from map(flush_counts, list(totals))


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, penalty: float = 2.0
) -> DataFrame:
    """Add ``lang_shares`` (proportions of the selected languages), ``lang_pred`` (the largest) and ``lang_score``.

    Each additional language must improve the log-likelihood by ``penalty * log(1 + words)``. ``lang_score`` is the
    primary language's proportion times its probability against the unselected languages, so it is low for both mixed
    and ambiguous texts. Ties are broken by language sort order. Prediction uses the full text and no other column.

    Texts that are null or contain no letters get ``und``, a score of 0 and no shares, as do all texts if the model
    has no languages. Returns one row per input row; the added columns overwrite existing ones of the same name.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    slice_bytes = (
        SLICE_BYTES
        * _LANGUAGES_PER_BATCH
        // max(len(model.languages), _LANGUAGES_PER_BATCH)
    )

    def predict_batch(column: pa.Array) -> Columns:
        pred = np.full(len(column), len(model.languages))
        scores = np.zeros(len(column))
        shares = np.zeros((len(model.languages), len(column)))
        valid = pc.match_substring_regex(column, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if model.languages and valid.any():
            likelihoods, offsets = model.word_likelihoods(column.filter(valid))
            mono_ll = row_sums(np.log(likelihoods), offsets, np.float64)
            shares[:, valid] = selected = _select_languages(
                likelihoods, offsets, mono_ll, penalty
            )
            pred[valid] = selected.argmax(axis=0)
            log_odds = np.where(
                selected > 0,
                -np.inf,
                mono_ll - np.take_along_axis(mono_ll, pred[valid][None], axis=0),
            )
            scores[valid] = selected.max(axis=0) * np.exp(
                -np.logaddexp.reduce(log_odds, axis=0, initial=0)
            )
        row_idx, lang_idx = np.nonzero(shares.T)
        bounds = np.searchsorted(row_idx, np.arange(len(column) + 1)).astype(np.int32)
        share_map = pa.MapArray.from_arrays(
            bounds, pa.array(labels[lang_idx], pa.string()), shares[lang_idx, row_idx]
        )
        return labels[pred], scores, share_map

    return annotate(docs, predict_batch, _SCHEMA, slice_bytes)


def _hash_char_ngrams(
    column: pa.Array,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the hashed 2-, 3- and 4-grams around each letter, per-word letter offsets and per-text word offsets.

    Letters are A-Z (case-insensitive) and all non-ASCII bytes. N-grams are zero-padded at word boundaries.
    """
    texts = Texts.of(column).lower()
    is_letter = (texts.data - np.uint8(ord("a")) < 26) | (texts.data >= 0x80)
    words = texts.words(is_letter)
    letters = texts.data[is_letter]
    offsets = counts_to_offsets(words.ends - words.starts)
    prev_letters = np.roll(letters, 1)
    prev_letters[offsets[:-1]] = 0
    # The leading 1 bit distinguishes n-grams of different lengths.
    codes = [(prev_letters.astype(np.uint64) | 0x100) << 8 | letters]
    next_letters = letters
    for _ in range(2):
        next_letters = np.roll(next_letters, -1)
        next_letters[offsets[1:] - 1] = 0
        codes.append(codes[-1] << 8 | next_letters)
    return [hash_buckets(code, _BUCKET_BITS) for code in codes], offsets, words.offsets


def _fit_mixture(
    likelihoods: np.ndarray, offsets: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each text's mixture over its ``allowed`` languages with EM; return the proportions and log-likelihoods."""
    n_words = np.diff(offsets)
    shares = allowed / allowed.sum(axis=0)
    for _ in range(_EM_STEPS):
        joint = likelihoods * np.repeat(shares.astype(np.float32), n_words, axis=1)
        evidence = joint.sum(axis=0)
        expected_words = row_sums(joint / evidence, offsets).astype(np.float64)
        shares = expected_words / expected_words.sum(axis=0)
    return shares, row_sums(np.log(evidence), offsets, np.float64)


def _select_languages(
    likelihoods: np.ndarray, offsets: np.ndarray, mono_ll: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the mixture proportions for the language set with the highest penalised likelihood.

    ``mono_ll`` holds the monolingual log-likelihoods. The candidates are the best single language, then the top k
    (k = 2, 3, ...) of the unrestricted mixture. That mixture's likelihood is an upper bound, used for early stopping.
    """
    n_words = np.diff(offsets)
    cost = penalty * np.log1p(n_words)
    unrestricted, upper_bound = _fit_mixture(
        likelihoods, offsets, np.ones(mono_ll.shape, bool)
    )
    rank = np.argsort(np.argsort(-unrestricted, axis=0, kind="stable"), axis=0)
    best_ll = mono_ll.max(axis=0)
    shares = 1.0 * (np.arange(len(mono_ll))[:, None] == mono_ll.argmax(axis=0))
    for n_extra in range(1, len(mono_ll)):
        active = np.flatnonzero(upper_bound - n_extra * cost > best_ll)
        if not len(active):
            break
        active_likelihoods = likelihoods.take(
            expand_ranges(offsets[active], n_words[active]), axis=1
        )
        fitted, ll = _fit_mixture(
            active_likelihoods,
            counts_to_offsets(n_words[active]),
            rank[:, active] <= n_extra,
        )
        penalised_ll = ll - n_extra * cost[active]
        improved = penalised_ll > best_ll[active]
        best_ll[active[improved]], shares[:, active[improved]] = (
            penalised_ll[improved],
            fitted[:, improved],
        )
    return shares
