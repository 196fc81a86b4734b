"""Evaluation metrics for predicted probabilities."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor

log = logging.getLogger(__name__)

_SCORE_BINS = 10_000


@dataclass(frozen=True)
class QualityMetrics:
    """``auc`` is the area under the ROC curve, and ``brier`` the mean squared error; None if undefined."""

    rows: int
    auc: float | None
    brier: float | None


def evaluate_predictions(predictions: DataFrame, label_col: str) -> QualityMetrics:
    """Log and return the AUC and Brier score of ``probability`` against a boolean label, using one score histogram."""
    label = col(label_col)
    probability = col("probability")
    bins = predictions.groupBy(floor(probability * _SCORE_BINS).alias("bin")).agg(
        count_if(label),
        count_if(~label),
        F.sum((probability - label.cast("double")) ** 2),
    )
    positives = negatives = concordant_pairs = squared_error = 0
    for _, bin_pos, bin_neg, bin_error in sorted(bins.collect()):
        concordant_pairs += bin_pos * (negatives + bin_neg / 2)
        positives = positives + bin_pos
        negatives = negatives + bin_neg
        squared_error = squared_error + bin_error

    rows = positives + negatives
    pairs = positives * negatives
    metrics = QualityMetrics(
        rows,
        concordant_pairs / pairs if pairs else None,
        squared_error / rows if rows else None,
    )
    log.info("Predictions of %s: %s", label_col, metrics)
    return metrics
