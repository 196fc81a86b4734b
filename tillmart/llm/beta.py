"""Beta distribution quantiles, implemented with built-in Spark functions."""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    exp,
    expm1,
    greatest,
    least,
    lit,
    ln,
    log1p,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

_MIN_SHAPE = 1e-6
# Convergence usually takes three or four iterations, or about a dozen at the minimum shape parameter.
_MAX_NEWTON_STEPS = 24
_TOLERANCE = 1e-5
# At or above this threshold, three terms of Stirling's series are accurate to nine digits.
_STIRLING_THRESHOLD = 8


def beta_lower_bound(alpha: Column, beta: Column, credibility: float) -> Column:
    """Return the ``1 - credibility`` quantile of a beta distribution, accurate to about six digits.

    Applies Newton's method to the log-CDF as a function of the log-odds. This is concave for all shape parameters,
    so every update is at or below the root and the bound holds even if the iteration limit is reached.
    Shape parameters below 1e-6, which can result from rounding, are clamped to 1e-6.
    """
    if not 0.5 <= credibility < 1:
        raise ValueError("The credibility of a lower bound is at least 0.5 and below 1")

    def solve_quantile(a: Column, b: Column, log_beta: Column) -> Column:
        def step(state: Column, _: Column) -> Column:
            next_state = _newton_step(
                state["log_odds"], a, b, log_beta, math.log1p(-credibility)
            )
            return when(state["open"], next_state).otherwise(state)

        initial_guess = ln(a / b) - NormalDist().inv_cdf(credibility) * sqrt(
            1 / a + 1 / b
        )
        iterations = array_repeat(lit(0), _MAX_NEWTON_STEPS)
        return aggregate(
            iterations,
            _newton_state(initial_guess, lit(True)),
            step,
            lambda state: exp(_log_sigmoid(state["log_odds"])),
        )

    alpha, beta = (
        greatest(shape.cast("double"), lit(_MIN_SHAPE)) for shape in (alpha, beta)
    )
    return _evaluate_once(solve_quantile, alpha, beta, _log_beta(alpha, beta))


def _newton_step(
    log_odds: Column, alpha: Column, beta: Column, log_beta: Column, log_target: float
) -> Column:
    log_x = _log_sigmoid(log_odds)
    log_complement = _log_sigmoid(-log_odds)
    log_density = alpha * log_x + beta * log_complement - log_beta
    # The continued fraction converges quickly only for the tail away from the bulk of the distribution.
    log_lower_tail = log_density - ln(
        _evaluate_once(_beta_continued_fraction, exp(log_x), alpha, beta)
    )
    log_upper_tail = log_density - ln(
        _evaluate_once(_beta_continued_fraction, exp(log_complement), beta, alpha)
    )

    def update_state(log_cdf: Column) -> Column:
        residual = log_cdf - log_target
        return _newton_state(
            log_odds - residual * exp(log_cdf - log_density),
            F.abs(residual) > _TOLERANCE,
        )

    use_lower_tail = log_odds < ln((alpha + 1) / (beta + 1))
    return _evaluate_once(
        update_state,
        when(use_lower_tail, log_lower_tail).otherwise(ln(-expm1(log_upper_tail))),
    )


def _beta_continued_fraction(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the incomplete beta function's continued fraction (DLMF 8.17.22) by backward recurrence."""

    def apply_term_pair(acc: Column, m: Column) -> Column:
        even_term = m * (b - m) * x / ((a + (2 * m - 1)) * (a + 2 * m))
        odd_term = (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + (2 * m + 1)))
        return 1 + even_term / (1 - odd_term / acc)

    pair_indices = sequence((40 + sqrt(least(a, b))).cast("int"), lit(1))
    return a * (
        1 - (a + b) * x / (a + 1) / aggregate(pair_indices, lit(1.0), apply_term_pair)
    )


def _log_beta(a: Column, b: Column) -> Column:
    """Compute the log-beta function using Stirling's series, arranged to avoid catastrophic cancellation."""

    def stirling_correction(z: Column) -> Column:
        return (1 / 12 - (1 / 360 - 1 / 1260 / z**2) / z**2) / z

    def log_rising_factorial(z: Column, n: int) -> Column:
        return ln(math.prod(z + i for i in range(n)))

    p = a + _STIRLING_THRESHOLD
    q = b + _STIRLING_THRESHOLD
    leading_terms = (
        ln(math.tau / (p + q)) / 2 - (p - 0.5) * log1p(q / p) - (q - 0.5) * log1p(p / q)
    )
    shift_correction = (
        log_rising_factorial(a + b, 2 * _STIRLING_THRESHOLD)
        - log_rising_factorial(a, _STIRLING_THRESHOLD)
        - log_rising_factorial(b, _STIRLING_THRESHOLD)
    )
    return (
        leading_terms
        + stirling_correction(p)
        + stirling_correction(q)
        - stirling_correction(p + q)
        + shift_correction
    )


def _log_sigmoid(log_odds: Column) -> Column:
    return least(log_odds, lit(0.0)) - log1p(exp(-F.abs(log_odds)))


def _newton_state(log_odds: Column, should_continue: Column) -> Column:
    return struct(log_odds.alias("log_odds"), should_continue.alias("open"))


def _evaluate_once(func: Callable[..., Column], *args: Column) -> Column:
    """Apply ``func(*args)``, evaluating each argument once. Inside a loop, Spark would recompute it on every use."""
    return transform(
        array(array(*args)), lambda values: func(*map(values.getItem, range(len(args))))
    )[0]
