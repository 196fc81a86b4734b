"""Jobs that add missing dimension members to prevent failed client lookups and dropped lines in the returns load.

They operate on a persisted copy of the dimension. Existing surrogate keys never change.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    localtimestamp,
    when,
)

from tillmart.functions.keys import canonical, client_key
from tillmart.operators.joins import join_aggregated
from tillmart.plans.dimensions.accounts import get_latest_accounts
from tillmart.plans.documents.reading import read_raw_lines, returns
from tillmart.scratch import materialize, scratch_path
from tillmart.sinks import Table, Target
from tillmart.sources import Source, Tables
from tillmart.sources.schemas import get_schema

log = logging.getLogger(__name__)


def get_or_create_dimension(tables: Tables, name: str, target: Target | None) -> Table:
    """Return the dimension table at ``target``, initializing it from the source on first use."""
    schema = get_schema(name)
    dimension = Table(
        tables.spark,
        target or scratch_path(tables.spark, name),
        schema=schema,
        identity=schema.names[0],
    )
    if not dimension.version:
        dimension.append(tables.read(name))
    return dimension


def dim_cliente_upsert(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Upsert accounts into the client dimension stored at ``target``.

    Existing clients are updated with their latest account's name, and new clients are inserted. Returns the full
    updated dimension with a ``merge_action`` for each row.
    """
    tables = Tables(spark, source)
    accounts = tables.read(
        "cuenta", "cod_cuenta", "numero_identificacion", "nombre", "fecha_modificacion"
    )
    skipped_count = accounts.filter(
        coalesce(client_key("numero_identificacion"), lit("")) == ""
    ).count()
    log.info("%d accounts have no usable identification and are skipped", skipped_count)

    dimension = get_or_create_dimension(tables, "dim_cliente", target)
    previous = dimension.read()
    existing = previous.withColumn("business_key", canonical("cliente_clave_alterna"))
    clients = get_latest_accounts(accounts).select("business_key", "nombre")
    updated = join_aggregated(existing, clients, "business_key", "left")
    updated = updated.withColumn(
        "cliente_nombre", coalesce("nombre", "cliente_nombre")
    ).select(*previous.columns)
    inserted = clients.join(
        existing.select("business_key").distinct(), "business_key", "left_anti"
    ).select(
        col("business_key").alias("cliente_clave_alterna"),
        col("nombre").alias("cliente_nombre"),
        localtimestamp().alias("fecha_carga"),
    )
    dimension.replace(updated.unionByName(inserted, allowMissingColumns=True))
    return _detect_client_changes(previous, dimension.read())


def dim_producto_inferred_members(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Insert an inferred member for each returned product code missing from the dimension at ``target``.

    Inferred members have a null name. Returns the new members with their return line count and first return date.
    """
    tables = Tables(spark, source)
    dimension = get_or_create_dimension(tables, "dim_producto", target)
    existing_codes = (
        dimension.read()
        .select(canonical("producto_clave_alterna").alias("cod_producto"))
        .distinct()
    )
    lines = read_raw_lines(
        tables, returns(tables, "fecha_documento"), "cod_producto"
    ).filter("cod_producto != ''")
    missing_products = materialize(
        join_aggregated(lines, existing_codes, "cod_producto", "left_anti")
        .groupBy(col("cod_producto").alias("producto_clave_alterna"))
        .agg(
            count_distinct("cod_documento_detalle").alias("return_lines"),
            F.min("fecha_documento").alias("first_returned"),
        ),
        "missing-products",
    )
    null_name = lit(None).cast("string").alias("producto_nombre")
    with dimension.change() as change:
        change.add(missing_products.select("producto_clave_alterna", null_name))
    return (
        change.added()
        .drop("producto_nombre")
        .join(missing_products, "producto_clave_alterna")
    )


def _detect_client_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    old_rows = previous.selectExpr(
        "cliente_clave", "cliente_clave AS previous_clave", "cliente_nombre AS old_name"
    )
    action = (
        when(col("previous_clave").isNull(), "inserted")
        .when(col("old_name").eqNullSafe(col("cliente_nombre")), "unchanged")
        .otherwise("updated")
    )
    return current.join(old_rows, "cliente_clave", "left").select(
        "cliente_clave",
        "previous_clave",
        "cliente_clave_alterna",
        "cliente_nombre",
        action.alias("merge_action"),
    )
