"""Market basket analysis. A basket is the set of products sold in a positive quantity on one ticket."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, try_divide

from tillmart.operators.baskets import Baskets
from tillmart.sources import Source, Tables


def basket_product_pairs(
    spark: SparkSession, source: Source, k: int = 5, at_least: int = 2
) -> DataFrame:
    """Return each product's top ``k`` co-purchases found in ``at_least`` baskets or more, with confidence and lift."""
    baskets = _build_ticket_baskets(Tables(spark, source))
    item_counts = baskets.item_counts
    confidence = col("together") / col("baskets")
    return (
        baskets.top_partners(k, at_least)
        .join(item_counts, "item")
        .join(item_counts.toDF("partner", "partner_baskets"), "partner")
        .select(
            col("item").alias("cod_produc"),
            "place",
            "partner",
            "together",
            confidence.alias("confidence"),
            (confidence * baskets.total / col("partner_baskets")).alias("lift"),
        )
    )


def frequent_product_sets(
    spark: SparkSession,
    source: Source,
    largest: int = 4,
    at_least: int = 5,
    one_basket_in: int = 1000,
) -> DataFrame:
    """Find frequent itemsets of two to ``largest`` products.

    An itemset needs a minimum basket count of ``at_least`` and a minimum support of ``1 / one_basket_in``.
    """
    baskets = _build_ticket_baskets(Tables(spark, source))
    return baskets.frequent_sets(
        max(at_least, math.ceil(baskets.total / one_basket_in)), largest
    ).select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(baskets.total)).alias("support"),
    )


def _build_ticket_baskets(tables: Tables) -> Baskets:
    sales = (
        tables.read("venta01", "cod_produc", "tiquete", "cantidad")
        .dropna()
        .filter("cantidad > 0")
    )
    return Baskets(sales.selectExpr("tiquete AS basket", "cod_produc AS item"))
