"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping labelling functions vote on each text. Expectation-maximisation uses their agreement to estimate each
function's accuracy on good and bad texts (Dawid and Skene, 1979). The posterior labels train a linear model over
hashed words and word shapes, which then scores every text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, ln, pmod, when, xxhash64

from tillmart.llm.signals import (
    character_counts,
    repeats_at_distance,
    ratio,
    compute_signals,
)
from tillmart.llm.tasks import apply_text_udf
from tillmart.llm.words import (
    RaggedArray,
    lengths_to_offsets,
    splitmix64_hash,
    split_words,
    word_hashes,
)
from tillmart.scratch import temporary_scratch

NUM_HASH_BUCKETS = 1 << 16

# Pseudo-counts of (correct, incorrect) votes: a heuristic rarely flags a good text and detects half of the bad ones.
_PRIOR_ON_GOOD, _PRIOR_ON_BAD = (19, 1), (5, 5)
_MAX_EM_STEPS = 500

_ROWS_PER_SHARD = 2500
_DESCENT_STEPS = 150
_PENALTY = 1e-4


@dataclass(frozen=True)
class LabellingFunction:
    """Thresholds a ``compute_signals`` metric: votes good up to ``good_up_to``, bad above ``bad_above``, else abstains."""

    measure: Callable[[Column], Column]
    good_up_to: float
    bad_above: float

    def vote(self, counts: Column) -> Column:
        value = self.measure(counts)
        return (
            when(value <= self.good_up_to, 1)
            .when(value > self.bad_above, -1)
            .otherwise(0)
        )


def _null_if_short_text(counts: Column, value: Column) -> Column:
    return when(counts["n_words"] >= 20, value)


def _heaps_exponent(counts: Column) -> Column:
    """Estimate the Heaps' law exponent, which is far less sensitive to text length than the type-token ratio."""
    return ln(counts["n_distinct_words"]) / ln(counts["n_words"] + 1)


LABELLING_FUNCTIONS = {
    "symbols": LabellingFunction(lambda c: ratio(c, "n_symbols", "n_words"), 0.02, 0.1),
    "punctuation": LabellingFunction(
        lambda c: ratio(c, "n_punctuation", "word_chars"), 0.06, 0.1
    ),
    "few_letters": LabellingFunction(
        lambda c: 1 - ratio(c, "n_letters", "word_chars"), 0.07, 0.2
    ),
    "capitals": LabellingFunction(
        lambda c: ratio(c, "n_capitals", "n_letters"), 0.1, 0.4
    ),
    "letterless_words": LabellingFunction(
        lambda c: ratio(c, "n_letterless_words", "n_words"), 0.1, 0.2
    ),
    "stutters": LabellingFunction(
        lambda c: ratio(c, "n_stutters", "n_words"), 0.05, 0.25
    ),
    "repeated_passages": LabellingFunction(
        lambda c: _null_if_short_text(c, ratio(c, "n_repeat_words", "n_words")),
        0.1,
        0.3,
    ),
    "repeated_phrases": LabellingFunction(
        lambda c: ratio(c, "n_echo_words", "n_words"), 0.3, 0.7
    ),
    "repeated_lines": LabellingFunction(
        lambda c: when(c["n_lines"] > 1, ratio(c, "n_dup_lines", "n_lines")), 0.1, 0.4
    ),
    "one_word": LabellingFunction(
        lambda c: _null_if_short_text(c, ratio(c, "n_top_word", "n_words")), 0.1, 0.2
    ),
    "few_words": LabellingFunction(
        lambda c: _null_if_short_text(c, 1 - _heaps_exponent(c)), 0.2, 0.3
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each labelling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good for each row of votes (1 good, -1 bad, 0 abstain)."""
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return _sigmoid(
            prior_log_odds
            + (votes > 0) @ good_vote_weights
            + (votes < 0) @ bad_vote_weights
        )


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a text is good, using all its words. Null texts and texts with no words score 0."""
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            words, buckets = _hash_features(texts)
            totals = np.bincount(words.owners, weights[buckets].sum(axis=0), len(words))
            return pa.array(
                _sigmoid(totals / np.maximum(words.lengths, 1)) * (words.lengths > 0)
            )

        return apply_text_udf(score_batch, "double", text)

    def judge(self, documents_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or replace ``quality_score`` and ``kept``, preserving all rows and other columns without a shuffle.

        The score depends only on the untruncated text, so duplicates get the same result. The threshold is inclusive.
        """
        scored_df = documents_df.withColumn("quality_score", self.score(col("text")))
        return scored_df.withColumn("kept", col("quality_score") >= threshold)


def fit_quality_classifier(
    documents_df: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    *,
    training_rows: int = 20_000,
) -> QualityClassifier:
    """Train a quality classifier using only the ``text`` column.

    The label model is fitted on votes from all texts, and the scorer on a hash-based sample of at most
    ``training_rows``. Texts are deduplicated to avoid biasing the fit; null texts and texts with no words are excluded.
    Without any usable training data, the classifier keeps every text that contains a word.
    """
    texts_df = documents_df.select("text", xxhash64("text").alias("digest"))
    with temporary_scratch(documents_df.sparkSession, "weak-labels") as scratch:
        deduplicated_df = (
            _with_votes(texts_df, labellers).select("digest", "votes").distinct()
        )
        votes_df, num_texts = scratch.keep_counting(deduplicated_df)
        # Safe to collect: there are at most 3 ** len(labellers) vote patterns, regardless of input size.
        pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
        votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
            -1, len(labellers)
        )
        model = fit_label_model(votes, np.array([count for _, count in pattern_counts]))

        in_sample = col("digest") / 2.0**64 + 0.5 <= training_rows / max(num_texts, 1)
        sampled_votes_df = (
            votes_df.filter(in_sample).orderBy("digest").limit(training_rows)
        )
        sample_df = (
            texts_df.filter(in_sample)
            .dropDuplicates(["digest"])
            .join(sampled_votes_df, "digest")
        )
        num_shards = max(math.ceil(min(num_texts, training_rows) / _ROWS_PER_SHARD), 1)
        return QualityClassifier(model, _fit_scorer(sample_df, model, num_shards))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns, weighted by their text counts."""

    def estimate_accuracy(
        class_counts: np.ndarray, correct_vote: int, prior: tuple[int, int]
    ) -> np.ndarray:
        return (class_counts @ (votes == correct_vote) + prior[0]) / (
            class_counts @ (votes != 0) + sum(prior)
        )

    # Initialise texts with two or more negative votes as bad to prevent label switching.
    p_good = ((votes < 0).sum(axis=1) < 2).astype(float)
    for _ in range(_MAX_EM_STEPS):
        class_prior = (counts @ p_good + 1) / (counts.sum() + 2)
        accuracy_on_good = estimate_accuracy(counts * p_good, 1, _PRIOR_ON_GOOD)
        accuracy_on_bad = estimate_accuracy(counts * (1 - p_good), -1, _PRIOR_ON_BAD)
        # Clamp accuracy to at least chance level so that a vote never counts towards the opposite class.
        model = LabelModel(
            class_prior,
            accuracy_on_good,
            np.maximum(accuracy_on_bad, 1 - accuracy_on_good),
        )
        p_good, prev_p_good = model.posterior(votes), p_good
        if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-8):
            break
    return model


def _with_votes(
    texts: DataFrame, labellers: Mapping[str, LabellingFunction]
) -> DataFrame:
    counts = col("counts")
    signals_df = texts.withColumn("counts", compute_signals(col("text"))).filter(
        counts["n_words"] > 0
    )
    return signals_df.withColumn(
        "votes", array(*(lf.vote(counts).cast("byte") for lf in labellers.values()))
    )


def _fit_scorer(sample_df: DataFrame, model: LabelModel, num_shards: int) -> np.ndarray:
    """Fit each shard of the sample in a separate task and average the coefficients, weighted by row count."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        soft_labels = model.posterior(np.array(shard["votes"].to_pylist()))
        return pa.table(
            {
                "rows": [len(shard)],
                "weights": [
                    _fit_logistic_regression(
                        shard["features"].combine_chunks(), soft_labels
                    )
                ],
            }
        )

    features = apply_text_udf(
        _sparse_features, "array<struct<bucket: int, value: double>>", col("text")
    )
    training_df = sample_df.select(
        pmod("digest", lit(num_shards)).alias("shard"),
        "votes",
        features.alias("features"),
    )
    fits = sorted(
        training_df.groupBy("shard")
        .applyInArrow(fit_shard, "rows long, weights array<double>")
        .collect()
    )
    if not fits:
        return np.zeros(NUM_HASH_BUCKETS)
    return np.average(
        [fit.weights for fit in fits], axis=0, weights=[fit.rows for fit in fits]
    )


def _fit_logistic_regression(features: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression on soft labels using Nesterov accelerated gradient descent.

    Each text's features sum to 3, which bounds the curvature and makes a step size of 1 safe.
    """
    row_ids = np.repeat(np.arange(len(labels)), features.value_lengths().to_numpy())
    buckets, values = (field.to_numpy() for field in features.flatten().flatten())
    buckets = buckets.astype(np.intp)
    weights = np.zeros(NUM_HASH_BUCKETS)
    lookahead = np.zeros(NUM_HASH_BUCKETS)
    for step in range(_DESCENT_STEPS):
        errors = (
            _sigmoid(np.bincount(row_ids, lookahead[buckets] * values, len(labels)))
            - labels
        )
        gradient = (
            np.bincount(buckets, errors[row_ids] * values, NUM_HASH_BUCKETS)
            / len(labels)
            + _PENALTY * lookahead
        )
        weights, prev_weights = lookahead - gradient, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def _hash_features(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the words and three hash buckets per word: the word itself, its shape bigram and its repetition flags."""
    words, vocabulary = split_words(texts)
    char_counts = character_counts(vocabulary)
    char_classes = ["letters", "capitals", "digits", "punctuation"]
    shape = sum(
        np.minimum(char_counts[name], 2) * 3**i for i, name in enumerate(char_classes)
    )[words.values]
    prev_shape = np.roll(shape, 1)
    prev_shape[words.bounds[:-1][words.lengths > 0]] = 0
    repeat_flags = (
        repeats_at_distance(words)
        + 2 * repeats_at_distance(words, 2)
        + 4 * words.in_repeats(4)
    )
    hashes = [
        word_hashes(vocabulary)[words.values],
        splitmix64_hash((shape + 1) << 8 | prev_shape),
        splitmix64_hash(repeat_flags),
    ]
    return words, (np.stack(hashes) % NUM_HASH_BUCKETS).astype(np.int64)


def _sparse_features(texts: pa.Array) -> pa.Array:
    """Return a sparse vector of hash bucket counts for each text, normalised by its word count."""
    words, buckets = _hash_features(texts)
    flat_indices, counts = np.unique(
        words.owners * NUM_HASH_BUCKETS + buckets, return_counts=True
    )
    row_ids, buckets = np.divmod(flat_indices, NUM_HASH_BUCKETS)
    entries = pa.StructArray.from_arrays(
        [buckets.astype(np.int32), counts / words.lengths[row_ids]], ["bucket", "value"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_ids, minlength=len(words))).astype(np.int32),
        entries,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
