"""Client dimension history. Reloading a client appends a new row instead of updating the existing one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from tillmart.functions.keys import canonical, client_key
from tillmart.operators.as_of import with_as_of_aggregates
from tillmart.operators.running import (
    over_following_rows,
    before,
    over_group,
    with_running_aggregates,
)
from tillmart.plans.documents.reading import returns
from tillmart.sinks import Target, publish
from tillmart.sources import Source, Tables


def dim_cliente_history(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Build an SCD Type 2 client history with contiguous validity periods. Each name change starts a new version."""
    loaded_at = col("valid_from")
    name = col("cliente_nombre")
    loads = (
        Tables(spark, source)
        .read("dim_cliente")
        .groupBy(
            canonical("cliente_clave_alterna").alias("business_key"),
            col("fecha_carga").alias("valid_from"),
        )
        .agg(
            F.max("cliente_clave").alias("cliente_clave"),
            max_by(name, "cliente_clave").alias("cliente_nombre"),
        )
        .filter("business_key != '' AND valid_from IS NOT NULL")
    )
    lagged = with_running_aggregates(
        loads,
        ["business_key"],
        [loaded_at],
        previous=before(F.max, struct(loaded_at, name)),
    )
    changes = lagged.filter(
        col("previous").isNull() | ~col("previous.cliente_nombre").eqNullSafe(name)
    )
    versions = with_running_aggregates(
        changes,
        ["business_key"],
        [loaded_at],
        earlier=before(F.sum, lit(1)),
        valid_to=over_following_rows(F.min, loaded_at),
    ).select(
        "business_key",
        (col("earlier") + 1).cast("int").alias("version_no"),
        "cliente_clave",
        name,
        loaded_at,
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
    return publish(versions, target, "client-history")


def returns_client_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each return to the client row effective on its date, and count the candidate rows for its key."""
    tables = Tables(spark, source)
    accounts = tables.read("cuenta", "cod_cuenta", "numero_identificacion")
    accounts = accounts.select(
        "cod_cuenta", client_key("numero_identificacion").alias("business_key")
    )
    documents = (
        returns(tables, "cod_cuenta", "fecha_documento")
        .join(accounts, "cod_cuenta", "left")
        .drop("cod_cuenta")
    )

    loaded_at = col("fecha_carga")
    clients = tables.read(
        "dim_cliente", "cliente_clave", "cliente_clave_alterna", "fecha_carga"
    )
    clients = clients.withColumns(
        {
            "business_key": canonical("cliente_clave_alterna"),
            "fecha_documento": loaded_at,
        }
    )
    return with_as_of_aggregates(
        documents,
        clients,
        ["business_key"],
        "fecha_documento",
        inclusive=True,
        in_force=before(
            F.max, when(loaded_at.isNotNull(), struct(loaded_at, "cliente_clave"))
        ),
        candidates=over_group(F.sum, lit(1)),
    ).select("cod_documento", "fecha_documento", "in_force.cliente_clave", "candidates")
