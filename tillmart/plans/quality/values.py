"""Column profiling and amount consistency checks for the document source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tillmart.functions.amounts import MONEY, PRICE_TOLERANCE, closest_tax_rate
from tillmart.operators.joins import LookupTable
from tillmart.operators.profile import profile_columns
from tillmart.sources import Source, Tables


def document_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute null, distinct and blank counts and the maximum length of every header and line column."""
    tables = Tables(spark, source)
    header_profile, line_profile = (
        profile_columns(tables.read(name)).select(lit(name).alias("table_name"), "*")
        for name in ("vista_documento", "vista_documento_detalle")
    )
    return header_profile.union(line_profile)


def line_price_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find lines whose gross price isn't list price minus discount, or whose VAT matches none of their tax rates.

    Expected VAT uses the closest matching rate, or 0 for a line without a valid rate.
    """
    tables = Tables(spark, source)
    line_key = col("cod_documento_detalle")
    gross = col("precio_bruto_unidad")
    vat = col("iva_unidad")
    price_cols = [
        "precio_lista_unidad",
        "descuento_unidad",
        "precio_bruto_unidad",
        "iva_unidad",
    ]
    lines = tables.read("vista_documento_detalle", "cod_documento_detalle", *price_cols)
    lines = lines.dropDuplicates(["cod_documento_detalle"])
    tax_rates = LookupTable(
        tables.read("documento_detalle_impuesto").filter("tarifa >= 0"),
        line_key,
        ["tarifa"],
    )

    closest_rate = closest_tax_rate(coalesce("tarifa", lit(0)))
    lines_with_rate = (
        tax_rates.optional(lines, line_key)
        .groupBy(line_key, *price_cols)
        .agg(closest_rate.alias("rate"))
    )
    violations = array(
        _flag_price_mismatch(
            "gross", gross, col("precio_lista_unidad") - col("descuento_unidad")
        ),
        _flag_price_mismatch("iva", vat, gross * col("rate")),
    )
    return lines_with_rate.select(line_key, inline(violations)).dropna(
        subset="rule_name"
    )


def _flag_price_mismatch(rule: str, actual: Column, expected: Column) -> Column:
    details = struct(
        lit(rule).alias("rule_name"),
        actual.alias("found"),
        expected.cast(MONEY).alias("expected"),
    )
    return when(F.abs(expected - actual) > PRICE_TOLERANCE, details)
