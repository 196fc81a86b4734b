"""Scale a job's partition count with its input to keep memory per task bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillmart.operators.skew import (
    is_broadcastable,
    get_shuffle_partitions,
    estimate_num_tasks,
)
from tillmart.scratch import materialize
from tillmart.session import temporary_settings

# A scan task buffers its rows only once, for the shuffle write, so it can handle several times as many rows.
_SHARES_PER_SCAN = 4


def run_with_sized_partitions(result_df: DataFrame, *input_dfs: DataFrame) -> DataFrame:
    """Return ``result_df``, computed with enough tasks per stage for the largest row count among ``input_dfs``.

    A session has a fixed number of shuffle partitions and coalesces them by compressed size, so the number of groups
    per task grows with the input. ``repartition`` would shuffle a hot group's rows before partial aggregation, so the
    session config is overridden instead. As the overrides are temporary, a large job is eagerly materialized in the
    scratch directory.
    """
    spark = result_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        0 if is_broadcastable(df) else estimate_num_tasks(df) for df in input_dfs
    )
    if num_tasks <= min(num_cores, get_shuffle_partitions(spark)):
        return result_df

    conf_overrides = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.minPartitionNum": str(
            max(num_cores, num_tasks // _SHARES_PER_SCAN)
        ),
    }
    with temporary_settings(spark, conf_overrides):
        return materialize(result_df, "sized")
