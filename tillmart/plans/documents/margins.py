"""Product margins net of returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from tillmart.functions.amounts import exact_sum, line_total
from tillmart.functions.clock import month_start
from tillmart.functions.codes import FINISHED_STATUS
from tillmart.plans.documents.reading import (
    read_deduplicated_lines,
    read_returns_and_invoices,
    partition_by_document_volume,
)
from tillmart.sources import Source, Tables


def product_margin_after_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Compute margin per month and product: sales excluding VAT, minus returns and the net cost of goods sold.

    Only finished documents are included, each in the month of its own date. Lines with a null quantity, price or cost
    are excluded from all sums and counted in ``unvalued_lines``.
    """
    tables = Tables(spark, source)
    headers = read_returns_and_invoices(tables, "estado", "fecha_documento").filter(
        col("estado") == FINISHED_STATUS
    )
    headers = headers.dropna().select(
        "cod_documento",
        "is_return",
        month_start("fecha_documento").alias("month_start"),
    )
    price = col("precio_bruto_unidad")
    cost = col("costo")
    is_return = col("is_return")
    has_amounts = col("cantidad").isNotNull() & price.isNotNull() & cost.isNotNull()

    def sum_net_of_returns(unit_value: Column) -> Column:
        """Sum signed line amounts, because subtracting two totals would lose the last digit of precision."""
        return exact_sum(
            when(
                has_amounts,
                line_total(when(is_return, -unit_value).otherwise(unit_value)),
            )
        )

    revenue = sum_net_of_returns(price)
    margin = sum_net_of_returns(price - cost)
    margins = (
        read_deduplicated_lines(
            tables, headers, "cod_producto", "cantidad", "precio_bruto_unidad", "costo"
        )
        .dropna(subset="cod_producto")
        .groupBy("month_start", "cod_producto")
        .agg(
            count_if(~has_amounts).alias("unvalued_lines"),
            exact_sum(when(has_amounts & ~is_return, line_total(price))).alias(
                "invoiced"
            ),
            exact_sum(when(has_amounts & is_return, line_total(price))).alias(
                "returned"
            ),
            sum_net_of_returns(cost).alias("net_cost"),
            margin.alias("margin"),
            when(revenue > 0, margin.cast("double") / revenue.cast("double")).alias(
                "margin_rate"
            ),
        )
    )
    return partition_by_document_volume(tables, margins)
