"""Compute exact statistics for all columns of a table in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    least,
    length,
    lit,
    posexplode,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, even if ``df`` is empty.

    ``blank_count`` and ``max_length`` only apply to string columns.

    The table is unpivoted to one row per cell, and equal values are counted before the shuffle. Values keep their
    type, in one column per data type, because casting numbers and timestamps to strings would dominate the cost.
    """
    types = list(
        dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    )
    column_by_type = {data_type: f"slot_{i}" for i, data_type in enumerate(types)}
    cells = array(
        *(
            struct(
                *(
                    (df[c.name] if c.dataType == t else lit(None).cast(t)).alias(
                        column_by_type[t]
                    )
                    for t in types
                )
            )
            for c in df.schema
        )
    )
    unpivoted = df.select(posexplode(cells).alias("position", "cell")).select(
        "position", "cell.*"
    )
    string_value = col(column_by_type[StringType()])
    count = col("count")
    is_null = least(
        lit(True), *(col(column).isNull() for column in column_by_type.values())
    )
    stats = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_null, count)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(when(trim(string_value) == "", count)).alias("blank_count"),
            F.max(length(string_value)).alias("max_length"),
        )
    )
    one_row = df.sparkSession.range(1, numPartitions=1)
    column_names = one_row.select(
        posexplode(lit(df.columns)).alias("position", "column_name")
    )
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        column_names.join(stats, "position", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "blank_count"])
        .withColumn("blank_count", when(is_string, col("blank_count")))
        .drop("position")
    )
