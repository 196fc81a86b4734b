"""Equi-joins that handle key skew on either side.

Nothing here forces a broadcast. Spark broadcasts a side whose measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise. In a shuffle join, adaptive query execution
(AQE) splits skewed partitions; this module covers the cases where it can't.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillmart.operators.skew import (
    find_hot_keys,
    is_broadcastable,
    get_num_salt_buckets,
    get_shuffle_partitions,
    estimate_num_tasks,
)
from tillmart.scratch import materialize

_PARTITION_COUNT_UPPER_BOUND = 1_000_000


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame that has just been aggregated by the join key.

    Spark would reuse the aggregation's partitioning, which prevents it from splitting skewed partitions of ``df``.
    The ``coalesce`` merges no partitions; it only hides that partitioning to force a reshuffle of ``aggregated_df``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(aggregated_df.coalesce(_PARTITION_COUNT_UPPER_BOUND), join_keys, how)


def join_distinct(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join and deduplicate, with a bounded number of ``left`` rows per task.

    Each task holds several copies of its rows for sorting and hashing. Spark sizes tasks by compressed bytes, which
    is a poor estimate of that memory, so large inputs are repartitioned by row count. Spark doesn't split skewed
    partitions of such a shuffle, so hot keys are salted with a row hash, which keeps duplicates in the same partition.
    """
    spark = left.sparkSession
    num_tasks = (
        0
        if is_broadcastable(left) or is_broadcastable(right)
        else estimate_num_tasks(left)
    )
    if num_tasks <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return left.join(right, key).distinct()

    join_keys = [key]
    if hot_keys := find_hot_keys(left, key):
        num_salts = when(col(key).isin(list(hot_keys)), num_tasks).otherwise(1)
        left = left.withColumn(
            "_salt", pmod(xxhash64(*left.columns), num_salts).cast("int")
        )
        right = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        join_keys.append("_salt")
    return (
        left.repartition(num_tasks, *join_keys)
        .join(right.repartition(num_tasks, *join_keys), join_keys)
        .distinct()
        .drop("_salt")
    )


class LookupTable:
    """A lookup table whose key need not be unique: each match produces an output row.

    Spark never splits skewed partitions on the right side of a left join, because each split would emit its own
    unmatched rows. The table's hot keys are therefore salted here.
    """

    def __init__(
        self, table: DataFrame, key: Column, value_columns: Sequence[str]
    ) -> None:
        self._table = table.select(key.alias("_key"), *value_columns).filter(
            col("_key").isNotNull()
        )

    def required(self, df: DataFrame, key: Column) -> DataFrame:
        """Add the value columns with an inner join, dropping unmatched rows."""
        return df.join(self._table, key == col("_key")).drop("_key")

    def optional(self, df: DataFrame, key: Column) -> DataFrame:
        """Add the value columns with a left join; unmatched rows get nulls."""
        if not self._hot_keys:
            return df.join(self._table, key == col("_key"), "left").drop("_key")

        hot_keys = list(self._hot_keys)
        salted_table = (
            self._table.filter(~col("_key").isin(hot_keys))
            .withColumn("_salt", lit(0))
            .union(self._salted_hot_rows)
        )
        is_hot = coalesce(key.isin(hot_keys), lit(False))
        replicated = df.withColumn(
            "_copy",
            explode(sequence(lit(0), when(is_hot, self._salts - 1).otherwise(0))),
        )
        joined = replicated.join(
            salted_table, (key == col("_key")) & (col("_copy") == col("_salt")), "left"
        )
        # A hot key always matches in some salt bucket, so drop its unmatched replicas.
        return joined.filter(col("_key").isNotNull() | ~is_hot).drop(
            "_key", "_salt", "_copy"
        )

    def count_matches(
        self, df: DataFrame, key: Column, output_column: str
    ) -> DataFrame:
        """Add the number of lookup matches for each row, without fanning out the join."""
        match_counts = self._table.groupBy("_key").agg(count("*").alias(output_column))
        joined = join_aggregated(
            df.withColumn("_key", key), match_counts, "_key", "left"
        )
        return joined.drop("_key").fillna(0, [output_column])

    @cached_property
    def _hot_keys(self) -> dict:
        return (
            {} if is_broadcastable(self._table) else find_hot_keys(self._table, "_key")
        )

    @cached_property
    def _salts(self) -> int:
        return get_num_salt_buckets(
            self._table.sparkSession, max(self._hot_keys.values())
        )

    @cached_property
    def _salted_hot_rows(self) -> DataFrame:
        """Hot-key rows, salted by row ID to spread exact duplicates. Materialized so retries see the same salts."""
        hot_rows = self._table.filter(col("_key").isin(list(self._hot_keys)))
        salt = pmod(F.hash(monotonically_increasing_id()), lit(self._salts))
        return materialize(hot_rows.withColumn("_salt", salt), "hot-rows")
