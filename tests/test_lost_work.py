"""Tests that recomputing only the shuffle output lost in an executor failure gives the same result."""

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillmart.operators.joins import LookupTable
from tillmart.operators.running import before, with_running_aggregates

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def collect_before_and_after_shuffle_loss(df: DataFrame) -> list[list[tuple]]:
    """Collect sorted rows before and after unregistering the first map output of each shuffle."""
    spark_context = df.sparkSession.sparkContext._jsc.sc()
    tracker = spark_context.env().mapOutputTracker()
    shuffle_server_id = spark_context.env().blockManager().shuffleServerId()
    first_shuffle_id = spark_context.newShuffleId()
    baseline_rows = df.collect()
    shuffle_ids = [
        shuffle_id
        for shuffle_id in range(first_shuffle_id, spark_context.newShuffleId())
        if tracker.containsShuffle(shuffle_id)
    ]
    assert shuffle_ids
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
    return [sorted(map(tuple, result)) for result in (baseline_rows, df.collect())]


def make_duplicate_rows(spark: SparkSession, num_rows: int) -> DataFrame:
    return spark.range(num_rows, numPartitions=4).select((col("id") * 0).alias("key"))


def test_skewed_group_partitioning_is_deterministic_on_recompute(spark):
    numbered_df = with_running_aggregates(
        make_duplicate_rows(spark, 400),
        ["key"],
        [col("key")],
        ahead=before(F.sum, lit(1)),
    )
    assert (
        collect_before_and_after_shuffle_loss(numbered_df)
        == [[(0, preceding_count) for preceding_count in range(400)]] * 2
    )


def test_hot_key_salting_is_deterministic_on_recompute(spark):
    lookup = LookupTable(spark.range(200, numPartitions=4), col("id") * 0, ["id"])
    joined_df = lookup.optional(make_duplicate_rows(spark, 1), col("key"))
    assert (
        collect_before_and_after_shuffle_loss(joined_df)
        == [[(0, value) for value in range(200)]] * 2
    )
