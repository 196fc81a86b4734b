"""Detect data skew: hot keys with too many rows for a single task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, grouping

# Row count threshold for a hot key. Defaults to half the average rows per shuffle partition, and at least 10,000.
HOT_KEY_ROWS_CONF = "spark.tillmart.hotKeyRows"

# Target number of rows per task for stages that hold all of a task's rows in memory.
TASK_ROWS_CONF = "spark.tillmart.taskRows"

_SAMPLE_ROWS_PER_HOT_KEY = 50

# The planner estimates a source of unknown size at exabytes, and a projection of it at a fraction of that.
_MAX_KNOWN_SIZE_BYTES = 1 << 50


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold, so skew is not a concern."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def is_larger(df: DataFrame, other: DataFrame) -> bool:
    """Return whether the planner has a size estimate for ``df`` and it exceeds the estimate for ``other``."""
    size, other_size = (
        side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        for side in (df, other)
    )
    return other_size < size <= _MAX_KNOWN_SIZE_BYTES


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Return the hot values of column ``key``, mapped to their estimated row counts.

    The estimates come from a sample, so use them only for load balancing, never to determine results.
    """
    spark = df.sparkSession
    threshold = _get_hot_key_threshold(spark)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    sample = df.select(key).sample(fraction, seed=0)
    key_counts = sample.rollup(key).agg(
        (count("*") / fraction).alias("rows"), grouping(key).alias("is_total")
    )
    # Any key beyond this limit has less than half an average shuffle partition's rows, and less than 0.1% of all rows.
    max_keys = max(2 * get_shuffle_partitions(spark), 1000)
    top_counts = (
        key_counts.filter(col("rows") >= threshold)
        .orderBy(desc("rows"))
        .take(1 + max_keys)
    )
    if top_counts and spark.conf.get(HOT_KEY_ROWS_CONF, None) is None:
        threshold = top_counts[0].rows / (2 * get_shuffle_partitions(spark))
    return {
        value: num_rows
        for value, num_rows, is_total in top_counts
        if num_rows >= threshold and not is_total
    }


def get_num_salt_buckets(spark: SparkSession, num_rows: float) -> int:
    """Return the bucket count that keeps each within the hot key threshold, capped at the shuffle partition count."""
    return min(
        math.ceil(num_rows / _get_hot_key_threshold(spark)),
        get_shuffle_partitions(spark),
    )


def estimate_num_tasks(df: DataFrame) -> int:
    """Estimate the number of tasks needed for each task's rows to fit in memory."""
    return math.ceil(
        df.count() / int(df.sparkSession.conf.get(TASK_ROWS_CONF, "200000"))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "10000"))
