"""Tax reports for return lines. Unlike in the fact table, a line with multiple tax rows is counted only once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
)

from tillmart.functions.amounts import (
    PRICE_TOLERANCE,
    closest_tax_rate,
    exact_sum,
    line_net,
    line_total,
)
from tillmart.functions.clock import month_start
from tillmart.functions.codes import FINISHED_STATUS, company_key, tax_class
from tillmart.operators.joins import LookupTable
from tillmart.plans.documents.reading import (
    NET_COLUMNS,
    read_deduplicated_lines,
    returns,
)
from tillmart.sources import Source, Tables


def returns_line_tax_rates(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct tax rates of each return line, with the tax class of the highest rate."""
    tables = Tables(spark, source)
    lines = read_deduplicated_lines(tables, returns(tables), *NET_COLUMNS)
    return (
        _with_tax_rows(tables, lines)
        .groupBy(*lines.columns)
        .agg(
            count("is_tax_row").alias("tax_rows"),
            sort_array(collect_set("tarifa")).alias("tarifas"),
        )
        .select(
            "cod_documento_detalle",
            "cod_documento",
            "tax_rows",
            "tarifas",
            tax_class(array_max("tarifas")).alias("tipo_iva"),
            line_net().alias("net"),
        )
    )


def returns_vat_summary(
    spark: SparkSession, source: Source, statuses: Sequence[int] = (FINISHED_STATUS,)
) -> DataFrame:
    """Sum the taxable base and refunded VAT by company, month and rate for VAT filing.

    Only dated returns in one of the ``statuses`` count as refunded. Each line is assigned the rate from its tax rows
    that matches the VAT charged, or null if it has no rates. If no rate matches, the closest is used and the line is
    grouped separately with ``fits_rate`` set to false.
    """
    tables = Tables(spark, source)
    headers = (
        returns(tables, "cod_almacen", "estado", "fecha_documento")
        .filter(col("fecha_documento").isNotNull() & col("estado").isin(list(statuses)))
        .select(
            "cod_documento",
            company_key().alias("empresa_clave"),
            month_start("fecha_documento").alias("month_start"),
        )
    )
    lines = read_deduplicated_lines(tables, headers, *NET_COLUMNS)
    vat_error = F.abs(
        col("precio_bruto_unidad") * coalesce("tarifa", lit(0)) - col("iva_unidad")
    )
    matches_rate = coalesce(vat_error <= PRICE_TOLERANCE, lit(False)).alias("fits_rate")
    return (
        _with_tax_rows(tables, lines)
        .groupBy(*lines.columns)
        .agg(closest_tax_rate(col("tarifa")).alias("tarifa"))
        .groupBy(
            "empresa_clave",
            "month_start",
            tax_class(col("tarifa")).alias("tipo_iva"),
            "tarifa",
            matches_rate,
        )
        .agg(
            count("*").alias("return_lines"),
            exact_sum(line_total(col("precio_bruto_unidad"))).alias("gross_total"),
            exact_sum(line_total(col("iva_unidad"))).alias("iva_total"),
        )
    )


def _with_tax_rows(tables: Tables, lines: DataFrame) -> DataFrame:
    line_key = col("cod_documento_detalle")
    taxes = tables.read("documento_detalle_impuesto").withColumn(
        "is_tax_row", lit(True)
    )
    return LookupTable(taxes, line_key, ["tarifa", "is_tax_row"]).optional(
        lines, line_key
    )
