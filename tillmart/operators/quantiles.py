"""Exact ranks and quantiles for groups of any size.

Spark's ``percentile`` holds all values of a group in one task's memory. This module starts from value counts
instead, and uses their cumulative sum to find the positions each value occupies in the sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillmart.operators.running import (
    RunningAggregate,
    before,
    over_group,
    with_running_aggregates,
)


def with_positions(
    value_counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count: Column,
    **extra_aggregates: RunningAggregate,
) -> DataFrame:
    """Add 1-based ``first_position`` and ``last_position`` columns, and ``group_size``.

    ``value_counts`` must have one row per key and value. ``extra_aggregates`` are computed in the same scan.
    """
    aggregates = {
        "_below": before(F.sum, count),
        "group_size": over_group(F.sum, count),
        **extra_aggregates,
    }
    cumulative_counts = with_running_aggregates(
        value_counts, keys, [col(value_column)], **aggregates
    )
    offset = col("_below")
    return cumulative_counts.withColumns(
        {"first_position": offset + 1, "last_position": offset + count}
    ).drop("_below")


def mean_rank() -> Column:
    """Return the average rank of tied values."""
    return (col("first_position") + col("last_position")) / 2


def quantile(value_column: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` percent of the group at or below it."""
    return F.min(
        when(
            col("last_position") * 100 >= col("group_size") * percent, col(value_column)
        )
    )


def median(value_column: str) -> Column:
    """Return an aggregate for the median as a double, averaging the two middle values of an even-sized group."""
    upper_median = F.min(
        when(col("last_position") * 2 > col("group_size"), col(value_column))
    )
    return (quantile(value_column, 50).cast("double") + upper_median.cast("double")) / 2
