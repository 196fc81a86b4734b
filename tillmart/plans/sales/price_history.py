"""Reconstruct price history from sales, since the product file holds only current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, min_by, try_divide

from tillmart.functions.amounts import to_thousandths
from tillmart.operators.quantiles import quantile, with_positions
from tillmart.plans.sales.prices import compute_unit_prices
from tillmart.sinks import Target, publish
from tillmart.sources import Source, Tables


def product_price_history(
    spark: SparkSession,
    source: Source,
    target: Target | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Write one row per POS product and price validity period.

    The daily price is the lower median of that day's unit prices. A new period starts when the relative change
    from the previous selling day exceeds ``tolerance``, and is valid until the next period starts.
    """
    sales = compute_unit_prices(Tables(spark, source), "fecha").dropna(subset="fecha")
    group_cols = ["cod_produc", "day"]
    price = col("unit_price")
    prices = sales.groupBy("cod_produc", col("fecha").cast("date").alias("day"), price)
    prices = prices.agg(
        count("*").alias("sales"), F.sum(to_thousandths(col("cantidad"))).alias("sold")
    )
    daily_prices = with_positions(
        prices, group_cols, "unit_price", col("sales")
    ).groupBy(*group_cols)
    daily_prices = daily_prices.agg(
        quantile("unit_price", 50).alias("unit_price"), F.sum("sold").alias("sold")
    )

    # From here on a product has at most one row per calendar day.
    day_window, period_window = (
        Window.partitionBy("cod_produc").orderBy(date_col)
        for date_col in ("day", "valid_from")
    )
    previous_price = lag(price).over(day_window)
    is_new_period = (price > (1 + tolerance) * previous_price) | (
        price < (1 - tolerance) * previous_price
    )
    periods = (
        daily_prices.withColumn("opens", is_new_period)
        .withColumn("period", count_if("opens").over(day_window))
        .groupBy("cod_produc", "period")
        .agg(
            F.min("day").alias("valid_from"),
            min_by(price, "day").alias("unit_price"),
            count("*").alias("selling_days"),
            (F.sum("sold") / 1000).alias("quantity"),
        )
    )
    history = periods.select(
        "cod_produc",
        "valid_from",
        lead("valid_from").over(period_window).alias("valid_to"),
        price,
        try_divide(price, lag(price).over(period_window)).alias("price_ratio"),
        "selling_days",
        "quantity",
    )
    return publish(history, target, "price-history")
