"""ABC classification and monthly sales growth for point-of-sale products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from tillmart.functions.amounts import is_finite
from tillmart.functions.clock import month_index, month_start
from tillmart.operators.running import before, over_group, with_running_aggregates
from tillmart.sources import Source, Tables


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by revenue. Class A covers the first 80% of revenue, B the next 15% and C the rest."""
    value = col("valorbase")
    revenue = col("revenue")
    products = (
        Tables(spark, source)
        .read("venta01", "cod_produc", "valorbase")
        .filter(col("cod_produc").isNotNull() & is_finite(value))
        .groupBy("cod_produc")
        .agg(F.sum(value.cast("decimal(38,2)")).alias("revenue"))
        .filter(revenue > 0)
    )
    ranked = with_running_aggregates(
        products,
        [],
        [-revenue, col("cod_produc")],
        products_ahead=before(F.sum, lit(1)),
        ahead=before(F.sum, revenue),
        total=over_group(F.sum, revenue),
    )
    prior_sum, total = col("ahead"), col("total")
    return ranked.select(
        "cod_produc",
        (col("products_ahead") + 1).alias("place"),
        revenue,
        ((prior_sum + revenue).cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        when(prior_sum * 100 < total * 80, "A")
        .when(prior_sum * 100 < total * 95, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def product_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled monthly units per product, with month-over-month and year-over-year growth."""
    units = col("cantidad")
    quantity = col("quantity")
    monthly_sales = (
        Tables(spark, source)
        .read("venta01", "cod_produc", "fecha", "cantidad")
        .dropna()
        .filter(is_finite(units))
        .groupBy("cod_produc", month_start("fecha").alias("month_start"))
        .agg(F.sum(units.cast("decimal(38,3)")).alias("quantity"))
    )
    product_window = Window.partitionBy("cod_produc").orderBy("month_start")
    months_to_next = month_index(
        lead("month_start").over(product_window)
    ) - month_index("month_start")
    gap_filled = (
        monthly_sales.withColumn("empty_months", coalesce(months_to_next - 1, lit(0)))
        .withColumn("step", explode(sequence(lit(0), "empty_months")))
        .select(
            "cod_produc",
            add_months("month_start", "step").alias("month_start"),
            when(col("step") == 0, quantity).otherwise(0).alias("quantity"),
        )
    )

    def compute_growth(lag_months: int) -> Column:
        previous = lag(quantity, lag_months).over(product_window)
        return when(
            previous > 0, (quantity - previous).cast("double") / previous.cast("double")
        )

    return gap_filled.withColumns(
        {"month_growth": compute_growth(1), "year_growth": compute_growth(12)}
    )
