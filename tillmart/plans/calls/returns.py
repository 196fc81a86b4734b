"""Reports that combine each customer's calls and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    month,
    stack,
    when,
    year,
)

from tillmart.functions.amounts import exact_sum, multiply_money
from tillmart.functions.clock import seconds_interval
from tillmart.functions.codes import was_answered, was_missed
from tillmart.operators.as_of import with_as_of_aggregates
from tillmart.operators.running import before
from tillmart.plans.calls.service import CALLS_TABLE
from tillmart.plans.documents.reading import returns
from tillmart.plans.returns_fact.rows import FactRowBuilder, left_join_fanout
from tillmart.plans.returns_fact.rules import LoadRules
from tillmart.sources import Source, Tables

_CLIENT_MONTH_KEYS = ["cliente_clave", "anio", "mes"]


def calls_before_returns(
    spark: SparkSession, source: Source, days: int = 7
) -> DataFrame:
    """For each return, count total and missed calls for the account's phone number in the preceding ``days`` days.

    Each count is the difference between the number's running totals at the end and start of the lookback window.
    This avoids a many-to-many join between calls and returns for high-volume phone numbers.
    """
    tables = Tables(spark, source)
    document_date = col("fecha_documento")
    sign = col("sign")
    signed_bounds = stack(
        lit(2),
        document_date,
        lit(1),
        document_date - seconds_interval(days * 24 * 3600),
        lit(-1),
    )
    window_bounds = (
        returns(tables, "cod_cuenta", "fecha_documento")
        .filter(document_date.isNotNull())
        .join(tables.read("cuenta", "cod_cuenta", "telefono"), "cod_cuenta", "left")
        .select("cod_documento", "telefono", signed_bounds.alias("inicio", "sign"))
    )
    calls = tables.read(
        CALLS_TABLE, "telefono", "inicio", "atencion_telefonica_estado"
    ).filter("inicio IS NOT NULL")
    running_totals = with_as_of_aggregates(
        window_bounds,
        calls,
        ["telefono"],
        "inicio",
        inclusive=False,
        calls=before(F.sum, lit(1)),
        missed=before(F.sum, was_missed().cast("int")),
        latest=before(F.max, col("inicio")),
    )
    call_count = F.sum(sign * col("calls"))
    return running_totals.groupBy("cod_documento").agg(
        call_count.alias("calls"),
        F.sum(sign * col("missed")).alias("missed_calls"),
        when(call_count > 0, F.max("latest")).alias("last_call_at"),
    )


def client_month_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate returns and calls per client and month. The facts are unioned rather than joined to avoid fan-out."""
    tables = Tables(spark, source)
    activity = _aggregate_returns_by_client_month(tables).unionByName(
        _get_calls_with_month(tables), allowMissingColumns=True
    )
    return (
        activity.groupBy(*_CLIENT_MONTH_KEYS)
        .agg(
            F.sum("return_documents").alias("return_documents"),
            exact_sum(col("return_net")).alias("return_net"),
            count("is_answered").alias("calls"),
            count_if("is_answered").alias("answered"),
        )
        .fillna(0, ["return_documents"])
    )


def _aggregate_returns_by_client_month(tables: Tables) -> DataFrame:
    """Aggregate the full history of the returns fact, then look up clients once per key and month."""
    builder = FactRowBuilder(tables, LoadRules(months=None))
    rows_per_client = (
        col("copies")
        * left_join_fanout("tax_rows")
        * left_join_fanout("employees")
        * col("products")
    )
    monthly_totals = (
        builder.match_counts()
        .filter("products > 0")
        .groupBy(
            builder.client_key.alias("key"),
            year("fecha_documento").alias("anio"),
            month("fecha_documento").alias("mes"),
        )
        .agg(
            count_distinct("cod_documento").alias("return_documents"),
            F.sum(multiply_money(col("net"), rows_per_client)).alias("return_net"),
        )
    )
    return builder.clients.required(monthly_totals, col("key")).drop("key")


def _get_calls_with_month(tables: Tables) -> DataFrame:
    calls = tables.read(
        CALLS_TABLE,
        "atencion_telefonica_fecha_clave",
        "cliente_clave",
        "atencion_telefonica_estado",
    )
    date_dim = tables.read("dim_fecha", "fecha_clave", "anio", "mes").dropna()
    return (
        calls.filter("cliente_clave IS NOT NULL")
        .join(date_dim, col("atencion_telefonica_fecha_clave") == col("fecha_clave"))
        .select(*_CLIENT_MONTH_KEYS, was_answered().alias("is_answered"))
    )
