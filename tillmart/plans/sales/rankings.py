"""Best-seller rankings for paid products.

Sales are aggregated by product code before the join to the product table, so the large side has one row per join
key and popular products cause no skew. Duplicate product records multiply that product's sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    lit,
    try_divide,
    when,
)

from tillmart.functions.amounts import to_thousandths
from tillmart.functions.keys import product_label
from tillmart.operators.ranking import top_k
from tillmart.sinks import Target, publish
from tillmart.sources import Source, Tables


def get_paid_products(tables: Tables) -> DataFrame:
    """Return each rankable product code and description, with its product row count in ``records``."""
    products = tables.read("producto", "cod_produc", "descripcio", "esgratuito")
    return (
        products.filter(_is_rankable())
        .groupBy("cod_produc", "descripcio")
        .agg(count("*").alias("records"))
    )


def product_sales_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return units sold and mean sale value per paid product, ignoring null and NaN amounts."""
    tables = Tables(spark, source)
    units = to_thousandths(col("cantidad"))
    value = to_thousandths(col("valorbase"))
    sales_by_code = (
        tables.read("venta01", "cod_produc", "cantidad", "valorbase")
        .groupBy("cod_produc")
        .agg(
            count("*").alias("sales"),
            coalesce(F.sum(units), lit(0.0)).alias("units"),
            try_divide(F.sum(value), count(value) * 1000).alias("valorbase"),
        )
    )
    return sales_by_code.join(get_paid_products(tables), "cod_produc").select(
        "cod_produc",
        "descripcio",
        product_label("cod_produc", "descripcio").alias("label"),
        (col("sales") * col("records")).alias("sale_rows"),
        (col("units") * col("records") / 1000).alias("cantidad"),
        "valorbase",
    )


def get_top_products(summary: DataFrame, measure: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` summary rows by ``measure``, breaking ties by ascending code and description."""
    products = summary.select("cod_produc", "descripcio", measure)
    return top_k(products, [desc_nulls_last(measure), "cod_produc", "descripcio"], k)


def top_products_by_quantity(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Publish the top five paid products by units sold, with bar chart legend labels and captions."""
    top_products = get_top_products(product_sales_summary(spark, source), "cantidad")
    chart_columns = {
        "label": product_label("cod_produc", "descripcio"),
        "caption": col("cantidad").cast("string"),
    }
    return publish(top_products.withColumns(chart_columns), target, "top-by-quantity")


def top_products_by_mean_value(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Publish the top five paid products by mean sale value."""
    return publish(
        get_top_products(product_sales_summary(spark, source), "valorbase"),
        target,
        "top-by-mean-value",
    )


def sales_exclusion_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many sales the rankings count once, count multiple times or exclude, and why."""
    tables = Tables(spark, source)
    sales_by_code = (
        tables.read("venta01", "cod_produc", "valorbase")
        .groupBy("cod_produc")
        .agg(
            count("*").alias("sales"),
            F.sum(to_thousandths(col("valorbase"))).alias("value"),
        )
    )
    product_stats = (
        tables.read("producto", "cod_produc", "descripcio", "esgratuito")
        .groupBy("cod_produc")
        .agg(
            count_if(_is_rankable()).alias("usable"),
            bool_or("esgratuito").alias("is_free"),
        )
    )
    rankable_count = col("usable")
    outcome = (
        when(col("cod_produc").isNull(), "no_code")
        .when(rankable_count.isNull(), "unknown_product")
        .when(rankable_count == 1, "counted_once")
        .when(rankable_count > 1, "counted_repeatedly")
        .when(col("is_free"), "free")
        .otherwise("incomplete_product")
    )
    return (
        sales_by_code.join(product_stats, "cod_produc", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("sales").alias("sale_rows"),
            count("cod_produc").alias("codes"),
            coalesce(F.sum("value") / 1000, lit(0.0)).alias("valorbase"),
        )
    )


def _is_rankable() -> Column:
    """Return a predicate for products that are explicitly marked as not free and have a description."""
    return ~col("esgratuito") & col("descripcio").isNotNull()
