import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.building import make_df
from tillmart.llm.beta import beta_lower_bound
from tillmart.llm.quality_rules import binomial_upper_bound

SHAPES = [1e-6, 0.2, 1.0, 3.0, 40.0, 1e6]


def bounds(spark, shapes, credibility: float) -> dict[tuple[float, float], float]:
    df = make_df(spark, "a double, b double", *shapes)
    return {
        (a, b): x
        for a, b, x in df.select(
            "*", beta_lower_bound(col("a"), col("b"), credibility)
        ).collect()
    }


def test_bound_matches_empirical_quantile(spark):
    for (a, b), bound in bounds(spark, product(SHAPES, SHAPES), 0.95).items():
        quantile = np.quantile(np.random.default_rng(1).beta(a, b, 200_000), 0.05)
        assert 0 <= bound <= 1 and bound == pytest.approx(quantile, abs=0.01)


@pytest.mark.parametrize("credibility", [0.5, 0.95, 0.9999])
def test_bound_matches_closed_forms_and_binomial_tails(spark, credibility):
    alpha = 1 - credibility
    integer_shapes = [2, 7, 300, 100_000]
    expected = {(0.5, 0.5): math.sin(math.pi * alpha / 2) ** 2}
    expected |= {(a, 1): alpha ** (1 / a) for a in SHAPES} | {
        (1, b): 1 - credibility ** (1 / b) for b in SHAPES
    }
    expected |= {
        (a, b): 1 - binomial_upper_bound(b - 1, a + b - 1, alpha)
        for a, b in product(integer_shapes, integer_shapes)
    }
    assert bounds(spark, expected, credibility) == pytest.approx(
        expected, rel=1e-6, abs=1e-11
    )


def test_bound_is_zero_or_one_for_near_zero_shapes(spark):
    expected = {
        (1e-30, 5.0): 0,
        (5.0, 1e-30): 1,
        (1e9, 1e-15): 1,
        (0.0, 5.0): 0,
        (5.0, 0.0): 1,
        (1e-15, 1e9): 0,
    }
    assert bounds(spark, expected, 0.95) == expected


@pytest.mark.parametrize("credibility", [0.2, 1])
def test_rejects_out_of_range_credibility(spark, credibility):
    with pytest.raises(ValueError, match="credibility"):
        beta_lower_bound(lit(1), lit(1), credibility)
