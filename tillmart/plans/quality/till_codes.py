"""Checks for till product codes that must be fixed for the product rankings to count every sale exactly once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    lit,
    ltrim,
    trim,
    when,
)

from tillmart.functions.amounts import to_thousandths
from tillmart.operators.joins import join_aggregated
from tillmart.sources import Source, Tables


def product_file_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find codes with duplicate product records, which overcount their sales, and list the conflicting columns."""
    products = Tables(spark, source).read("producto").filter("cod_produc IS NOT NULL")
    differing_cols = (
        when(_has_multiple_values(name), name)
        for name in products.drop("cod_produc").columns
    )
    return (
        products.groupBy("cod_produc")
        .agg(
            count("*").alias("records"),
            array_compact(array(*differing_cols)).alias("differing_columns"),
        )
        .filter("records > 1")
    )


def unknown_till_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Find sold codes that are missing from the product file, with their sales totals and a suggested match.

    Tills pad codes and drop leading zeros. ``candidates`` counts the product codes that match after stripping
    padding and leading zeros, and ``suggested_code`` is the lowest of them.
    """
    tables = Tables(spark, source)
    join_key = ltrim(trim("cod_produc"), lit("0")).alias("bare")
    known = tables.read("producto", "cod_produc").distinct()
    unknown = (
        tables.read("venta01", "cod_produc", "valorbase")
        .filter("cod_produc IS NOT NULL")
        .groupBy("cod_produc")
        .agg(
            count("*").alias("sale_rows"),
            (F.sum(to_thousandths(col("valorbase"))) / 1000).alias("valorbase"),
        )
        .join(known, "cod_produc", "left_anti")
    )
    lookup = known.groupBy(join_key).agg(
        count("*").alias("candidates"), F.min("cod_produc").alias("suggested_code")
    )
    return (
        join_aggregated(unknown.select("*", join_key), lookup, "bare", "left")
        .drop("bare")
        .fillna(0)
    )


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if a column has multiple distinct values, counting null as a value."""
    return (F.min(column) != F.max(column)) | count(column).between(1, count("*") - 1)
