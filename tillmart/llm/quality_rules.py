"""Quality rules with cutoffs calibrated to bound the false rejection rate.

All rules tighten together over a predefined sequence of strictness levels. On a labelled holdout set, an exact
binomial bound certifies the levels with an acceptable false rejection rate in each stratum. The levels are nested,
so fixed-sequence testing needs no correction, and the significance level is split across strata
(Angelopoulos et al., "Learn then test", 2021). Each stratum uses a certified level with the fewest errors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from tillmart.llm.signals import ratio, compute_signals
from tillmart.llm.tasks import ship_library
from tillmart.scratch import ScratchDirectory

# Level 0 applies no cutoffs, level 1 uses each rule's lenient cutoff, and this level uses the strict cutoff.
MAX_STRICTNESS = 32

_CERTIFICATE_SCHEMA = "pooled boolean, stratum string, level int, good_labels long, good_rejected long, rejection_bound double"


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document when a metric derived from its ``signals`` exceeds the cutoff."""

    measure: Callable[[Column], Column]
    lenient: float
    strict: float

    def cutoffs(self) -> Column:
        """Return an array of cutoffs indexed by strictness level."""
        return lit(
            [
                math.inf,
                *np.geomspace(self.lenient, self.strict, MAX_STRICTNESS).tolist(),
            ]
        )


RULES = {
    "symbols": QualityRule(lambda c: ratio(c, "n_symbols", "n_words"), 0.6, 0.02),
    "capitals": QualityRule(lambda c: ratio(c, "n_capitals", "n_letters"), 0.9, 0.1),
    "few_letters": QualityRule(
        lambda c: 1 - ratio(c, "n_letters", "word_chars"), 0.8, 0.1
    ),
    "letterless_words": QualityRule(
        lambda c: ratio(c, "n_letterless_words", "n_words"), 0.6, 0.05
    ),
    "stutters": QualityRule(lambda c: ratio(c, "n_stutters", "n_words"), 0.7, 0.05),
    "one_word": QualityRule(lambda c: ratio(c, "n_top_word", "n_words"), 0.7, 0.12),
    "repeated_lines": QualityRule(
        lambda c: ratio(c, "n_dup_lines", "n_lines"), 0.9, 0.15
    ),
    "long_words": QualityRule(lambda c: ratio(c, "word_chars", "n_words"), 30, 8),
}


@dataclass(frozen=True)
class RiskSettings:
    """Risk target: with probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``.

    With ``pool_small_strata``, strata with too few good labels to certify are pooled, so an individual one may
    exceed the target. Otherwise they get no cutoffs and the guarantee holds for every stratum.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    pool_small_strata: bool = True


@dataclass(frozen=True)
class Cutoffs:
    """Calibrated strictness levels by stratum.

    ``certificates`` has one row per stratum with enough good labels and one ``pooled`` row for the rest, with
    ``stratum``, ``level``, ``good_labels``, ``good_rejected`` and the exact upper bound ``rejection_bound``.
    """

    rules: Mapping[str, QualityRule]
    stratum: str
    certificates: DataFrame

    def judge(self, signals_df: DataFrame) -> DataFrame:
        """Add or replace ``base_failed``, ``level``, ``failed_rules`` and ``kept`` on the output of ``with_signals``.

        A document is kept if it passes the base rules and its stratum's cutoffs. Strata without their own
        certificate, including unseen ones, fall back to the pooled level, or to level 0 if there is none. A metric
        equal to its cutoff passes, duplicate rows get the same result, and empty input produces empty output.
        """
        pooled_row = self.certificates.where("pooled").first()
        stratum_levels_df = self.certificates.where("NOT pooled").select(
            "stratum", "level"
        )
        nested_df = signals_df.select(struct("*").alias("row"))
        joined_df = nested_df.join(
            stratum_levels_df,
            col("row")[self.stratum].cast("string").eqNullSafe(col("stratum")),
            "left",
        )
        level = coalesce("level", lit(pooled_row.level if pooled_row else 0))
        with_level_df = joined_df.select(
            col("row").withField("level", level).alias("row")
        ).select("row.*")

        signals = col("signals")
        violations = (
            when(rule.measure(signals) > rule.cutoffs()[col("level")], name)
            for name, rule in self.rules.items()
        )
        failure_cols = {
            "base_failed": _fails_base_rules(),
            "failed_rules": array_compact(array(*violations)),
        }
        evaluated_df = with_level_df.withColumns(failure_cols)
        return evaluated_df.withColumn(
            "kept", ~col("base_failed") & (size("failed_rules") == 0)
        )


def with_signals(documents: DataFrame) -> DataFrame:
    """Add or replace ``signals``, computed over the full ``text``, and ``digest``, a text hash for deduplication."""
    return documents.withColumns(
        {"digest": xxhash64("text"), "signals": compute_signals(col("text"))}
    )


def calibrate_cutoffs(
    signals_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str,
    risk: RiskSettings = RiskSettings(),
    rules: Mapping[str, QualityRule] = RULES,
) -> Cutoffs:
    """Calibrate cutoffs on the output of ``with_signals``, using labels of ``doc_id`` and ``quality`` (1 good, 0 bad).

    The fixed base rules reject texts with fewer than 20 words (including null and empty texts) or with over 30% of
    their words in repeated passages. The guarantee covers only documents that pass them. Duplicate texts count as one
    observation, null ids and labels are ignored, and null is a valid stratum. If a stratum or the pool has too few
    good labels to certify, or there are no labels, only the base rules apply.
    """
    scratch = ScratchDirectory(signals_df.sparkSession, "quality-rules")
    signals = col("signals")
    max_passed_levels = [
        size(F.filter(rule.cutoffs(), lambda cutoff: rule.measure(signals) <= cutoff))
        - 1
        for rule in rules.values()
    ]
    eligible_df = signals_df.where(~_fails_base_rules()).select(
        "doc_id",
        "digest",
        col(stratum_col).cast("string").alias("stratum"),
        array_min(array(max_passed_levels)).alias("passed"),
    )
    valid_labels_df = (
        labels_df.where("quality IS NOT NULL")
        .selectExpr("doc_id", "quality = 1 AS good")
        .distinct()
    )
    holdout_df = eligible_df.join(valid_labels_df, "doc_id").drop("doc_id").distinct()
    histogram_df = scratch.keep(holdout_df.groupBy("stratum", "good", "passed").count())

    strata_df = histogram_df.groupBy("stratum").agg(
        F.sum(col("count") * col("good").cast("int")).alias("good_labels")
    )
    alpha = (1 - risk.confidence) / max(strata_df.count(), 1)
    has_too_few_labels = col("good_labels") < math.log(alpha) / math.log1p(
        -risk.false_rejection
    )
    pooling_df = strata_df.select(
        col("stratum").alias("member"), has_too_few_labels.alias("pooled")
    )
    if not risk.pool_small_strata:
        pooling_df = pooling_df.where("NOT pooled")
    calibration_df = histogram_df.join(
        pooling_df, col("stratum").eqNullSafe(col("member"))
    )
    calibration_df = calibration_df.withColumn(
        "stratum", when(~col("pooled"), col("stratum"))
    )
    calibration_df = calibration_df.groupBy("pooled", "stratum", "good", "passed").agg(
        F.sum("count").alias("count")
    )

    def calibrate_group(key: tuple, group_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [(*key, *_calibrate_stratum(group_pdf, risk.false_rejection, alpha))]
        )

    ship_library()
    certificates_df = calibration_df.groupBy("pooled", "stratum").applyInPandas(
        calibrate_group, _CERTIFICATE_SCHEMA
    )
    return Cutoffs(rules, stratum_col, scratch.keep(certificates_df))


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which ``P(X <= events)`` equals ``alpha``."""
    if events >= trials:
        return 1.0
    # Truncate the tail: terms further below ``events`` are lost to floating-point rounding.
    outcomes = np.arange(events, max(events - 20 * math.isqrt(events) - 50, -1), -1)
    first_log_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(events + 1)
        - math.lgamma(trials - events + 1)
    )
    log_coeffs = first_log_coeff + np.append(
        0, np.log(outcomes[:-1] / (trials - outcomes[1:])).cumsum()
    )
    low, high = events / trials, 1.0
    for _ in range(45):
        rate = (low + high) / 2
        tail_prob = np.exp(
            log_coeffs
            + outcomes * math.log(rate)
            + (trials - outcomes) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if tail_prob > alpha else (low, rate)
        if high - low < 1e-12:
            break
    return high


def _calibrate_stratum(
    histogram: pd.DataFrame, max_rejection_rate: float, alpha: float
) -> tuple[int, int, int, float]:
    """Select a stratum's level from its good and bad document counts by highest level passed.

    Return ``(level, good_labels, good_rejected, rejection_bound)``.
    """

    def count_accepted(pdf: pd.DataFrame) -> np.ndarray:
        return (
            np.bincount(pdf["passed"], pdf["count"], MAX_STRICTNESS + 1)[::-1]
            .cumsum()[::-1]
            .astype(np.int64)
        )

    good_accepted = count_accepted(histogram[histogram["good"]])
    bad_accepted = count_accepted(histogram[~histogram["good"]])
    good_rejected = good_accepted[0] - good_accepted
    bounds = [0.0]
    for n_rejected in good_rejected[1:]:
        if (
            bound := binomial_upper_bound(n_rejected, good_accepted[0], alpha)
        ) > max_rejection_rate:
            break
        bounds.append(bound)
    error_counts = (good_rejected + bad_accepted)[: len(bounds)]
    best_levels = np.flatnonzero(error_counts == error_counts.min())
    # Break ties with the median level to leave a margin from both the good and the bad holdout documents.
    level = best_levels[(len(best_levels) - 1) // 2]
    return level, good_accepted[0], good_rejected[level], bounds[level]


def _fails_base_rules() -> Column:
    return expr(
        "signals.n_words < 20 OR 100 * signals.n_repeat_words > 30 * signals.n_words"
    )
