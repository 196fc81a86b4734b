"""Call counts by status and year. The year comes from the date dimension and is never parsed from the date key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tillmart.functions.codes import ANSWERED, MISSED
from tillmart.operators.joins import join_aggregated
from tillmart.sinks import Target, publish
from tillmart.sources import Source, Tables


def calls_by_status_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count calls by raw status and year, with each status's share of the yearly total."""
    counts = (
        _count_daily_calls(Tables(spark, source))
        .groupBy("estado", "anio")
        .agg(F.sum("calls").alias("conteo"))
    )
    yearly_totals = counts.groupBy("anio").agg(F.sum("conteo").alias("year_total"))
    share = col("conteo") / col("year_total")
    return join_aggregated(counts, yearly_totals, "anio").select(
        *counts.columns, "year_total", share.alias("share")
    )


def calls_answered_vs_not(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Pivot yearly call counts into answered and missed columns. A count is null if the year has no such calls."""
    status = col("estado")
    call_count = col("calls")
    yearly_counts = (
        _count_daily_calls(Tables(spark, source))
        .filter(status.isin(ANSWERED, MISSED))
        .groupBy("anio")
        .agg(
            F.sum(when(status == ANSWERED, call_count)).alias("contestadas"),
            F.sum(when(status == MISSED, call_count)).alias("no_contestadas"),
        )
    )
    return publish(yearly_counts, target, "answered-vs-not")


def _count_daily_calls(tables: Tables) -> DataFrame:
    """Count calls by day and status, then join the date dimension. Rows with a null status or year are dropped."""
    calls = tables.read(
        "fact_atencion_telefonica",
        "atencion_telefonica_fecha_clave",
        "atencion_telefonica_estado",
    )
    daily_counts = (
        calls.toDF("fecha_clave", "estado")
        .groupBy("fecha_clave", "estado")
        .agg(count("*").alias("calls"))
    )
    date_dim = tables.read("dim_fecha", "fecha_clave", "anio")
    return daily_counts.join(date_dim, "fecha_clave").filter(
        "estado IS NOT NULL AND anio IS NOT NULL"
    )
