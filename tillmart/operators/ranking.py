"""Top-k and ranking operators. For top-k, each task applies a local limit of k rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillmart.operators.joins import join_aggregated
from tillmart.operators.running import before, with_running_aggregates


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based row number in a leading ``place`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per group sorted by ``order_by``, with a 1-based row number in column ``name``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def with_rank(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a global rank without moving all rows to a single partition.

    The rank is 1 plus the number of rows with a lower ``value``, which must not be null.
    """
    cumulative_counts = with_running_aggregates(
        df.withColumn("_value", value),
        [],
        [col("_value")],
        _ahead=before(F.sum, lit(1)),
    )
    ranks = cumulative_counts.groupBy("_value").agg((F.min("_ahead") + 1).alias(name))
    return join_aggregated(cumulative_counts, ranks, "_value").select(*df.columns, name)
