"""Language identification for multilingual texts (based on Lui, Lau and Baldwin 2014).

Each text is modelled as a sequence of short monolingual phrases, scored by their character
n-grams. Expectation-maximisation estimates the language proportions. Languages are then added in
descending order of proportion, and the set with the highest penalised likelihood is selected.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from furrow.llm import shingles
from furrow.llm.batches import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
    text_udf,
)

UNDETERMINED = "und"
ORDERS, BUCKET_BITS = (1, 2, 4), 17
PHRASE_WORDS = 4
# Limits the model size, which is half a megabyte per language.
MAX_LANGUAGES = 512
# Floor on phrase likelihoods, so that a single foreign name cannot dominate a text's score.
MIN_LIKELIHOOD = 1e-6
TOLERANCE = 1e-3


class Phrases(NamedTuple):
    """Likelihoods by language and phrase, phrase weights, and phrase counts for a batch of texts."""

    likelihoods: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def of(self, text_indices: np.ndarray) -> "Phrases":
        phrase_indices = concat_ranges(
            lengths_to_offsets(self.counts)[:-1][text_indices],
            self.counts[text_indices],
        )
        likelihoods = self.likelihoods.take(phrase_indices, axis=1)
        return self._make(
            (likelihoods, self.weights[phrase_indices], self.counts[text_indices])
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of ``values`` over each text's phrases."""
        return np.add.reduceat(
            values * self.weights, lengths_to_offsets(self.counts)[:-1], axis=-1
        )

    def joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(shares, self.counts, axis=1)


def estimate_shares(
    phrases: Phrases, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's maximum-likelihood shares of ``allowed`` languages and its log likelihood.

    Convergence is checked per text, so results do not depend on the other texts in the batch.
    """
    shares = allowed / allowed.sum(axis=0)
    active_rows = np.flatnonzero(allowed.sum(axis=0) > 1)
    while len(active_rows):
        active_phrases = phrases.of(active_rows)
        joint = active_phrases.joint(shares[:, active_rows])
        updated = active_phrases.sums(joint / joint.sum(axis=0))
        updated /= updated.sum(axis=0)
        delta = np.abs(updated - shares[:, active_rows]).max(axis=0)
        shares[:, active_rows] = updated
        active_rows = active_rows[delta > TOLERANCE]
    return shares, phrases.sums(np.log(phrases.joint(shares).sum(axis=0)))


def select_mixtures(phrases: Phrases, penalty: float) -> np.ndarray:
    """Return shares by language and text. Each language costs ``penalty`` plus a BIC penalty."""
    all_languages = np.ones((len(phrases.likelihoods), len(phrases.counts)), bool)
    full_shares, upper_bound = estimate_shares(phrases, all_languages)
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    cost = penalty + 0.5 * np.log(phrases.counts)
    best_shares = np.zeros_like(full_shares)
    best_scores = np.full(len(cost), -np.inf)
    for size in range(1, len(full_shares) + 1):
        active_rows = np.flatnonzero(upper_bound - size * cost > best_scores)
        if not len(active_rows):
            break
        shares, log_likelihood = estimate_shares(
            phrases.of(active_rows), ranks[:, active_rows] < size
        )
        scores = log_likelihood - size * cost[active_rows]
        improved = scores > best_scores[active_rows]
        best_shares[:, active_rows[improved]], best_scores[active_rows[improved]] = (
            shares[:, improved],
            scores[improved],
        )
    return best_shares


class LanguageModel(NamedTuple):
    """Log probabilities by language and hashed n-gram."""

    languages: list[str]
    log_probabilities: np.ndarray

    def phrases(self, texts: pa.Array) -> Phrases:
        letters = _letter_code_points(texts)
        starts, ends = shingles.word_bounds(letters.values)
        word_counts = np.diff(np.searchsorted(starts, letters.offsets))
        is_phrase_start = (
            concat_ranges(np.zeros_like(word_counts), word_counts) % PHRASE_WORDS == 0
        )
        bounds = lengths_to_offsets(ends - starts + 1)[np.append(is_phrase_start, True)]
        buckets = _ngram_buckets(letters.values)
        scores = np.empty((len(self.languages), len(bounds) - 1))
        for row, log_probs in zip(scores, self.log_probabilities):
            row[:] = np.add.reduceat(
                sum(map(log_probs.take, buckets)), bounds[:-1]
            ) / len(ORDERS)
        likelihoods = np.exp(scores - scores.max(axis=0)) + MIN_LIKELIHOOD
        weights = (
            np.diff(np.flatnonzero(np.append(is_phrase_start, True))) / PHRASE_WORDS
        )
        return Phrases(likelihoods, weights, -(-word_counts // PHRASE_WORDS))

    def identify(self, texts: pa.Array, penalty: float) -> list[tuple]:
        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        if not self.languages:
            return predictions
        phrases = self.phrases(texts)
        rows = np.flatnonzero(phrases.counts)
        phrases = phrases.of(rows)
        shares = select_mixtures(phrases, penalty)
        monolingual_scores = phrases.sums(np.log(phrases.likelihoods))
        odds = np.exp(monolingual_scores - monolingual_scores.max(axis=0))
        confidences = (odds * (shares > 0)).sum(axis=0) / odds.sum(axis=0)
        for row, row_shares, confidence in zip(
            rows.tolist(), shares.T.tolist(), confidences.tolist()
        ):
            mixture = [
                (name, round(share, 6))
                for name, share in zip(self.languages, row_shares)
                if share
            ]
            mixture.sort(key=lambda component: -component[1])
            predictions[row] = (
                mixture[0][0],
                round(mixture[0][1] * confidence, 6),
                mixture,
            )
        return predictions


def fit_language_model(
    docs: DataFrame, *, lang: str = "lang", text: str = "text", smoothing: float = 0.02
) -> LanguageModel:
    """Fit an n-gram model on all documents that have a language label and at least one letter.

    Counts are pre-aggregated per task, so the shuffle stays small even if languages are skewed.
    Each language is interpolated, with weight ``smoothing``, with a background distribution that
    averages all languages and the uniform distribution.
    """
    labelled = docs.select(col(lang).cast("string"), make_valid_utf8(text)).toDF(
        "lang", "text"
    )
    labelled = labelled.where(col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"The column {lang} names more than {MAX_LANGUAGES} languages."
        )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket int, count long"
    )
    table = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(table["lang"]).sort()
    counts = np.zeros((len(languages), 2**BUCKET_BITS))
    rows = pc.index_in(table["lang"], languages).to_numpy()
    counts[rows, table["bucket"].to_numpy()] = table["count"].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 2.0**-BUCKET_BITS) / (len(frequencies) + 1)
    smoothed = (1 - smoothing) * frequencies + smoothing * background
    return LanguageModel(languages.to_pylist(), np.log(smoothed).astype(np.float32))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 15.0,
    text: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add a struct of ``lang``, ``score`` and ``mixture`` for each full text, without a shuffle.

    ``mixture`` lists the selected languages and their shares, sorted by descending share and then
    by name. ``lang`` is the first of them, and ``score`` is its share times the probability that
    the best single language is in the mixture. Null texts and texts without letters get ``und``
    with score 0, as do all texts if the model has no languages. Duplicate rows get the same result.
    """
    schema = (
        "lang string, score double, mixture array<struct<lang: string, share: double>>"
    )
    identify_udf = text_udf(lambda texts: model.identify(texts, penalty), schema, 2**19)
    return docs.withColumn(output, identify_udf(text))


def _letter_code_points(texts: pa.Array) -> Ragged:
    return shingles.code_points(
        pc.utf8_lower(texts).fill_null("").to_pylist(), shingles.is_letter
    )


def _ngram_buckets(code_points: np.ndarray) -> list[np.ndarray]:
    """Return, per order, the hash bucket of the n-gram ending at each letter and word end.

    N-grams never cross word boundaries.
    """
    follows_letter = code_points[:-1] != 0
    is_ngram_end = follows_letter | (code_points[1:] != 0)
    hashes, buckets = code_points.copy(), []
    for order in range(1, max(ORDERS) + 1):
        hashes = (hashes + np.uint32(order)) * np.uint32(0x9E3779B1)
        if order in ORDERS:
            buckets.append(
                (hashes[1:][is_ngram_end] >> (32 - BUCKET_BITS)).astype(np.intp)
            )
        hashes[1:] = (hashes[:-1] ^ (hashes[:-1] >> 15)) * follows_letter + code_points[
            1:
        ]
    return buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for rows in iter_slices(texts):
                buckets = np.concatenate(
                    _ngram_buckets(_letter_code_points(texts[rows]).values)
                )
                totals[language.as_py()] += np.bincount(
                    buckets, minlength=2**BUCKET_BITS
                )
    for language, counts in totals.items():
        used_buckets = np.flatnonzero(counts).astype(np.int32)
        columns = [
            pa.repeat(language, len(used_buckets)),
            used_buckets,
            counts[used_buckets],
        ]
        yield pa.record_batch(columns, ["lang", "bucket", "count"])
