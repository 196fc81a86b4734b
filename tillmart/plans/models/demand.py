"""Forecast weekly demand per till product using exponential smoothing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    floor,
    lit,
    posexplode,
    rint,
    when,
)

from tillmart.functions.amounts import is_finite, to_thousandths
from tillmart.functions.clock import midnight
from tillmart.sinks import Target, publish
from tillmart.sources import Source, Tables

FIRST_WEEK = date(2024, 9, 2)

# Weighted quantities are summed as whole millionths so that forecasts don't depend on row order.
_RESOLUTION = 1e6


def product_demand_forecast(
    spark: SparkSession,
    source: Source,
    target: Target | None = None,
    first_week: date = FIRST_WEEK,
    weeks: int = 4,
    smoothing: float = 0.12,
) -> DataFrame:
    """Return forecast and actual units per product for ``weeks`` weeks starting at ``first_week``.

    The forecast uses only sales before ``first_week``. In closed form, exponential smoothing is a weighted sum whose
    weights decay by a factor of ``1 - smoothing`` per week, so one aggregation fits all products without building
    a time series.
    """
    units = col("cantidad")
    week_offset = floor(datediff("fecha", lit(first_week)) / 7)
    sales = (
        Tables(spark, source)
        .read("venta01", "cod_produc", "fecha", "cantidad")
        .dropna()
    )
    horizon_end = midnight(first_week + timedelta(weeks=weeks))
    sales = sales.filter((units > 0) & is_finite(units) & (col("fecha") < horizon_end))

    weight = when(week_offset < 0, smoothing * F.pow(1 - smoothing, -1 - week_offset))
    actuals = (
        coalesce(F.sum(when(week_offset == i, to_thousandths(units))) / 1000, lit(0.0))
        for i in range(weeks)
    )
    products = sales.groupBy("cod_produc").agg(
        (F.sum(rint(units * weight * _RESOLUTION)) / _RESOLUTION).alias("forecast"),
        array(*actuals).alias("sold"),
    )
    forecasts = (
        products.dropna(subset="forecast")
        .select("*", posexplode("sold").alias("ahead", "actual"))
        .withColumn("week_start", date_add(lit(first_week), col("ahead") * 7))
        .select("cod_produc", "week_start", "actual", "forecast")
    )
    return publish(forecasts, target, "demand-forecast")
