"""Checks for late-arriving and duplicate source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, greatest, lit, struct

from tillmart.functions.clock import month_start
from tillmart.operators.narrowing import prefilter_by_keys
from tillmart.plans.documents.reading import returns
from tillmart.scratch import materialize
from tillmart.sources import Source, Tables


def returns_arrival_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative share of each month's returns recorded in the database, by days of delay.

    A load misses rows recorded after it runs, so this shows the lookback window that a reload needs. A return
    recorded before its document date counts as on time.
    """
    delay_days = greatest(datediff("fecha_registro", "fecha_documento"), lit(0))
    month_window = Window.partitionBy("month_start")
    cumulative_count = F.sum("documents").over(month_window.orderBy("days_late"))
    return (
        returns(Tables(spark, source), "fecha_documento", "fecha_registro")
        .dropna()
        .groupBy(
            month_start("fecha_documento").alias("month_start"),
            delay_days.alias("days_late"),
        )
        .agg(count("*").alias("documents"))
        .withColumn(
            "stored_share", cumulative_count / F.sum("documents").over(month_window)
        )
    )


def calls_loaded_twice(spark: SparkSession, source: Source) -> DataFrame:
    """Find calls that duplicate an earlier row in all but the surrogate key, inflating every call report.

    Calls with a null start time can't be told apart, so they are never reported.
    """
    calls = (
        Tables(spark, source)
        .read("fact_atencion_telefonica")
        .filter("inicio IS NOT NULL")
    )
    key, *value_cols = calls.columns
    call_groups = calls.groupBy(*value_cols).agg(
        F.min(key).alias("original_clave"), count("*").alias("rows")
    )
    dup_groups = call_groups.filter("rows > 1").select(
        struct(*value_cols).alias("call"), "original_clave"
    )
    dup_groups = materialize(dup_groups, "repeated-calls")
    # Use a struct as the join key so that the field comparisons are null-safe.
    candidates = prefilter_by_keys(
        calls.select(key, struct(*value_cols).alias("call")), "call", lambda: dup_groups
    )
    duplicates = candidates.join(dup_groups, "call").filter(
        col(key) > col("original_clave")
    )
    return duplicates.select(
        key,
        "original_clave",
        "call.inicio",
        "call.telefono",
        "call.atencion_telefonica_estado",
    )
