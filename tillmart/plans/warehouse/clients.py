"""Deduplicate the client dimension so that lookups don't fan out rows in the returns fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)

from tillmart.functions.amounts import exact_sum
from tillmart.functions.keys import canonical
from tillmart.operators.columns import collect_calendar_keys
from tillmart.operators.joins import join_aggregated
from tillmart.plans.returns_fact.table import (
    CLIENT_KEY,
    DOCUMENT_KEY,
    MONTH_KEY,
    NET_VALUE_COLUMN,
    FactTable,
)
from tillmart.plans.warehouse.store import CALLS, Warehouse
from tillmart.scratch import ScratchDirectory, temporary_scratch
from tillmart.sinks import Table
from tillmart.sources.schemas import LONG, columns, get_schema

_CLIENT_KEY = "cliente_clave"


def merge_duplicate_clients(warehouse: Warehouse) -> int:
    """Deduplicate clients, remap both fact tables to the surviving keys, and return the number of rows retired.

    Rows are duplicates if they share a non-empty business key. The most recently loaded row survives, with ties
    broken by the highest surrogate key. Retired rows are deleted from the dimension last, which preserves
    referential integrity and lets a rerun complete a run that failed at any point.
    """
    dimension = warehouse.table("dim_cliente")
    key_mapping = get_key_mapping_table(warehouse)
    calls = warehouse.table(CALLS)
    with temporary_scratch(warehouse.spark, "client-merge") as scratch:
        new_mapping, retired_count = scratch.keep_counting(
            _build_survivor_mapping(dimension.read())
        )
        if not retired_count:
            return 0
        # A surviving key from an earlier merge may itself be retired by this one.
        prior_mapping = _remap_keys(
            key_mapping.read().join(new_mapping, "retired_clave", "left_anti"),
            "surviving_clave",
            new_mapping,
        )
        key_mapping.replace(prior_mapping.union(new_mapping))
        if calls.version:
            calls.replace(_remap_keys(calls.read(), _CLIENT_KEY, key_mapping.read()))
        _deduplicate_returns(warehouse.returns(), key_mapping.read(), scratch)
        dimension.replace(
            dimension.read().join(
                new_mapping, col(_CLIENT_KEY) == col("retired_clave"), "left_anti"
            )
        )
    return retired_count


def get_key_mapping_table(warehouse: Warehouse) -> Table:
    """Return the table that maps every retired client key to its current surviving key."""
    return warehouse.table(
        "client_merges", schema=columns(retired_clave=LONG, surviving_clave=LONG)
    )


def compute_client_totals(warehouse: Warehouse) -> DataFrame:
    """Return each client's retired keys and call count, plus its row count and net value in the returns fact."""
    retired_keys = (
        get_key_mapping_table(warehouse)
        .read()
        .groupBy(col("surviving_clave").alias(_CLIENT_KEY))
    )
    calls = warehouse.table(CALLS, schema=get_schema(CALLS)).read().groupBy(_CLIENT_KEY)
    returns = warehouse.returns().read().groupBy(col(CLIENT_KEY).alias(_CLIENT_KEY))
    aggregates = [
        retired_keys.agg(
            sort_array(collect_list("retired_clave")).alias("retired_claves")
        ),
        calls.agg(count("*").alias("calls")),
        returns.agg(
            count("*").alias("fact_rows"),
            exact_sum(col(NET_VALUE_COLUMN)).alias("net_total"),
        ),
    ]
    clients = (
        warehouse.table("dim_cliente").read().select(_CLIENT_KEY, "cliente_nombre")
    )
    joined = reduce(
        lambda acc, df: acc.join(df, _CLIENT_KEY, "left"), aggregates, clients
    )
    return joined.withColumn(
        "retired_claves", coalesce("retired_claves", array())
    ).fillna(0)


def _build_survivor_mapping(dimension: DataFrame) -> DataFrame:
    clients = dimension.select(
        _CLIENT_KEY, "fecha_carga", canonical("cliente_clave_alterna").alias("client")
    )
    clients = clients.filter("client != ''")
    survivors = clients.groupBy("client").agg(
        F.max(struct("fecha_carga", _CLIENT_KEY))[_CLIENT_KEY].alias("surviving_clave")
    )
    mapping = join_aggregated(clients, survivors, "client").select(
        col(_CLIENT_KEY).alias("retired_clave"), "surviving_clave"
    )
    return mapping.filter("retired_clave != surviving_clave")


def _remap_keys(df: DataFrame, key: str, key_mapping: DataFrame) -> DataFrame:
    joined = df.join(key_mapping.toDF(key, "_survivor"), key, "left")
    return joined.withColumn(key, coalesce("_survivor", key)).select(*df.columns)


def _deduplicate_returns(
    fact: FactTable, key_mapping: DataFrame, scratch: ScratchDirectory
) -> None:
    """Remap client keys and keep one copy of each document that a load wrote once per duplicate client row."""
    months = collect_calendar_keys(
        fact.read().join(
            key_mapping, col(CLIENT_KEY) == col("retired_clave"), "left_semi"
        ),
        MONTH_KEY,
    )
    if not months:
        return
    existing = fact.read_partitions(months)
    dedup_keys = [DOCUMENT_KEY, "as_of", CLIENT_KEY]
    remapped = _remap_keys(
        existing.withColumn("old_key", col(CLIENT_KEY)), CLIENT_KEY, key_mapping
    )
    chosen_keys = scratch.keep(
        remapped.groupBy(*dedup_keys).agg(F.max("old_key").alias("chosen_key"))
    )
    deduplicated = remapped.join(chosen_keys, dedup_keys, "left").filter(
        "old_key <=> chosen_key"
    )
    fact.replace_partitions(months, deduplicated.select(*existing.columns))
