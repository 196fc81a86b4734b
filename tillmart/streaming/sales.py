"""Streaming jobs that ingest point-of-sale (POS) sales and rank products.

Both jobs keep their state in their own time-partitioned tables, so each micro-batch reads only the partitions
covering its sale dates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from tillmart.functions.amounts import exact_sum, is_finite
from tillmart.functions.clock import date_key
from tillmart.operators.columns import collect_calendar_keys
from tillmart.operators.joins import join_aggregated
from tillmart.operators.ranking import top_k_per_group
from tillmart.plans.sales.ingest import clean_sales
from tillmart.plans.sales.rankings import get_paid_products
from tillmart.scratch import materialize
from tillmart.sinks import Table, Target
from tillmart.sources import Source, Tables
from tillmart.sources.schemas import DAY, INT, TEXT, columns, get_schema
from tillmart.streaming.runner import MicroBatch, PeriodFunction, start

SALE_SCHEMA = get_schema(
    "venta01",
    ["tiquete", "renglon", "caja", "fecha", "cod_produc", "cantidad", "valorbase"],
)

_QUANTITY_TYPE = DecimalType(38, 3)
_DAILY_SCHEMA = columns(
    sale_day=DAY, cod_produc=TEXT, descripcio=TEXT, cantidad=_QUANTITY_TYPE, period=INT
)
LEADERBOARD_SCHEMA = columns(
    sale_day=DAY,
    place=INT,
    cod_produc=TEXT,
    descripcio=TEXT,
    cantidad=_QUANTITY_TYPE,
    period=INT,
)

_UNDATED_PERIOD = 0


def get_sales_table(spark: SparkSession, path: Target) -> Table:
    return Table(
        spark,
        path,
        schema=StructType([*SALE_SCHEMA, *columns(period=INT)]),
        partition_by="period",
    )


def start_deduplicated_sales_stream(
    sales_df: DataFrame,
    target: Target,
    quarantine_target: Target,
    trigger_interval: str | None = None,
    period_fn: PeriodFunction = date_key,
) -> StreamingQuery:
    """Append deduplicated sales to ``target``, regardless of how often or how late a POS terminal resends them.

    Rows missing a ticket or line number cannot be deduplicated and are written to ``quarantine_target`` as is.
    """
    sales_table = get_sales_table(sales_df.sparkSession, target)
    quarantine_table = Table(
        sales_df.sparkSession, quarantine_target, schema=SALE_SCHEMA
    )
    period_key = coalesce(period_fn(col("fecha")), lit(_UNDATED_PERIOD))
    has_required_keys = col("tiquete").isNotNull() & col("renglon").isNotNull()

    def ingest_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(quarantine_table):
            quarantine_table.append(
                batch.rows.filter(~has_required_keys).hint("rebalance"),
                marks=batch.marks,
            )
        if batch.is_new_to(sales_table):
            valid_df = materialize(
                batch.rows.filter(has_required_keys)
                .withColumn("period", period_key)
                .distinct(),
                "sales",
            )
            new_sales_df = valid_df.subtract(
                read_stored_tickets(sales_table, valid_df)
            ).hint("rebalance", "period")
            sales_table.append(
                new_sales_df.sortWithinPartitions("period", "tiquete"),
                marks=batch.marks,
            )

    return start(
        clean_sales(sales_df).select(*SALE_SCHEMA.names),
        target,
        ingest_batch,
        trigger_interval,
    )


def read_stored_tickets(sales_table: Table, sales_df: DataFrame) -> DataFrame:
    """Read the stored rows for the tickets in ``sales_df``, using Parquet statistics to skip files outside their range."""
    periods, min_ticket, max_ticket = sales_df.agg(
        collect_set("period"), F.min("tiquete"), F.max("tiquete")
    ).first()
    candidates_df = sales_table.read_partitions(periods).filter(
        col("tiquete").between(min_ticket, max_ticket)
    )
    return join_aggregated(
        candidates_df, sales_df.select("tiquete").distinct(), "tiquete", "left_semi"
    )


def get_leaderboard_table(spark: SparkSession, path: Target) -> Table:
    return Table(spark, path, schema=LEADERBOARD_SCHEMA, partition_by="period")


def start_top_products_stream(
    sales_df: DataFrame,
    source: Source,
    target: Target,
    trigger_interval: str | None = None,
    period_fn: PeriodFunction = date_key,
    k: int = 5,
) -> StreamingQuery:
    """Maintain a daily leaderboard of the top ``k`` paid products by quantity sold. Products in ``source`` are static.

    Refunds can drop a product out of the top ``k``, so totals for all products are stored in ``target/daily_totals``.
    """
    spark = sales_df.sparkSession
    quantity = col("cantidad")
    products_df = materialize(get_paid_products(Tables(spark, source)), "paid-products")
    totals_table = Table(
        spark,
        f"{os.fspath(target)}/daily_totals",
        schema=_DAILY_SCHEMA,
        partition_by="period",
    )
    leaderboard_table = get_leaderboard_table(spark, target)

    def update_leaderboard(batch: MicroBatch) -> None:
        if not batch.is_new_to(leaderboard_table):
            return
        periods = collect_calendar_keys(batch.rows, "period")
        if batch.is_new_to(totals_table):
            batch_totals_df = (
                _sum_quantity(batch.rows)
                .join(products_df, "cod_produc")
                .withColumn("cantidad", quantity * col("records"))
            )
            merged_df = _sum_quantity(
                totals_table.read_partitions(periods).unionByName(
                    batch_totals_df.drop("records")
                )
            )
            totals_table.replace_partitions(
                periods, merged_df.hint("rebalance", "period"), marks=batch.marks
            )
        order_by = [quantity.desc(), "cod_produc", "descripcio"]
        top_products_df = top_k_per_group(
            totals_table.read_partitions(periods), ["sale_day"], order_by, k
        )
        leaderboard_table.replace_partitions(
            periods, top_products_df.hint("rebalance", "period"), marks=batch.marks
        )

    dated_sales_df = sales_df.dropna(subset="fecha").select(
        period_fn(col("fecha")).alias("period"),
        col("fecha").cast("date").alias("sale_day"),
        "cod_produc",
        when(is_finite(quantity), quantity).alias("cantidad"),
    )
    return start(dated_sales_df, target, update_leaderboard, trigger_interval)


def _sum_quantity(df: DataFrame) -> DataFrame:
    """Round ``cantidad`` to three decimal places and sum it, grouping by all other columns."""
    total_quantity = exact_sum(col("cantidad"), _QUANTITY_TYPE.simpleString())
    return df.groupBy(*df.drop("cantidad").columns).agg(
        total_quantity.alias("cantidad")
    )
