"""Fact table maintenance jobs: historical backfill and key repair for late-arriving clients."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillmart.functions.amounts import QUANTITY, exact_sum
from tillmart.functions.clock import month_key
from tillmart.functions.codes import has_type
from tillmart.functions.keys import canonical, client_key
from tillmart.operators.joins import join_aggregated
from tillmart.plans.returns_fact.rows import FactRowBuilder
from tillmart.plans.returns_fact.rules import LoadRules
from tillmart.plans.returns_fact.table import (
    CLIENT_KEY,
    DOCUMENT_KEY,
    MONTH_KEY,
    NET_VALUE_COLUMN,
    FactTable,
)
from tillmart.scratch import releasing_scratch, temporary_scratch
from tillmart.sources import Source, Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    loaded_months: list[int]
    skipped_months: list[int]
    undated_returns: int


def count_returns_by_month(tables: Tables, rules: LoadRules) -> dict[int | None, int]:
    """Count returns by month (yyyymm). Those with a null date are counted under ``None``."""
    documents = tables.read(
        "vista_documento", "cod_documento", "cod_documento_tipo", "fecha_documento"
    )
    return dict(
        documents.filter(has_type(rules.document_type))
        .groupBy(month_key("fecha_documento"))
        .count()
        .collect()
    )


def backfill(
    source: Source,
    fact: FactTable,
    rules: LoadRules | None = None,
    passes: int = 2,
    on_published: Callable[[list[int]], None] | None = None,
) -> BackfillReport:
    """Load all returns that have a date, overwriting their month partitions. Months already backfilled are skipped.

    Lines and tax rows have no date column, so even a single month requires a full scan. Pending months are
    therefore batched into a few ``passes``: more passes lose less work on interruption, while fewer read less data.
    ``on_published`` is called with each pass's months once they are committed.
    """
    tables = Tables(fact.spark, source)
    rules = replace(rules or LoadRules(), months=None)
    monthly_counts = count_returns_by_month(tables, rules)
    undated_count = monthly_counts.pop(None, 0)
    log.info("%d returns are left out for lack of a date", undated_count)
    completed_months = sorted(
        month for month in monthly_counts if _backfill_id(month) in fact.loads
    )
    pending_months = sorted(monthly_counts.keys() - completed_months)

    months_per_pass = max(1, math.ceil(len(pending_months) / passes))
    for start in range(0, len(pending_months), months_per_pass):
        months = pending_months[start : start + months_per_pass]
        with releasing_scratch():
            rows = FactRowBuilder(
                tables, rules, only=month_key("fecha_documento").isin(months)
            ).build()
            fact.replace_months(
                months, rows, rules.as_of, loads=map(_backfill_id, months)
            )
        log.info("Published the months %s", months)
        if on_published:
            on_published(months)
    return BackfillReport(pending_months, completed_months, undated_count)


def compute_control_totals(fact: FactTable) -> DataFrame:
    """Return a single row with the fact table's row count, document count and total net value."""
    return fact.read().agg(
        count("*").alias("fact_rows"),
        count_distinct(DOCUMENT_KEY).alias("documents"),
        exact_sum(col(NET_VALUE_COLUMN)).alias("net_total"),
    )


def compute_monthly_totals(fact: FactTable) -> DataFrame:
    """Compute the fact table's control totals per month and company."""
    return (
        fact.read()
        .groupBy(MONTH_KEY, "devolucion_empresa_clave")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct(DOCUMENT_KEY).alias("documents"),
            exact_sum(col("devolucion_cantidad"), QUANTITY).alias("quantity"),
            exact_sum(col(NET_VALUE_COLUMN)).alias("net_total"),
            count_if(col(CLIENT_KEY).isNull()).alias("rows_without_client"),
        )
    )


def repair_client_keys(source: Source, fact: FactTable) -> DataFrame:
    """Fill client keys left null by late-arriving dimension members.

    The lowest matching key is used, so no rows are added. Returns the documents that had null keys, each
    with its client key and row count after the repair.
    """
    tables = Tables(fact.spark, source)
    unresolved_documents = (
        fact.read()
        .filter(col(CLIENT_KEY).isNull())
        .select(DOCUMENT_KEY, MONTH_KEY)
        .distinct()
    )
    clients = (
        tables.read("dim_cliente", "cliente_clave", "cliente_clave_alterna")
        .groupBy(canonical("cliente_clave_alterna").alias("business_key"))
        .agg(F.min("cliente_clave").alias("cliente_clave"))
    )
    business_keys = (
        tables.read("vista_documento", "cod_documento", "cod_cuenta")
        .withColumnRenamed("cod_documento", DOCUMENT_KEY)
        .join(unresolved_documents, DOCUMENT_KEY)
        .join(
            tables.read("cuenta", "cod_cuenta", "numero_identificacion"), "cod_cuenta"
        )
        .select(
            DOCUMENT_KEY,
            MONTH_KEY,
            client_key("numero_identificacion").alias("business_key"),
        )
    )
    with temporary_scratch(fact.spark, "client-repair") as scratch:
        fact.fill_client_keys(
            scratch.keep(
                join_aggregated(business_keys, clients, "business_key").drop(
                    "business_key"
                )
            )
        )

    document_summary = (
        fact.read()
        .groupBy(DOCUMENT_KEY)
        .agg(F.min(CLIENT_KEY).alias(CLIENT_KEY), count("*").alias("fact_rows"))
    )
    return document_summary.join(unresolved_documents, DOCUMENT_KEY, "left_semi")


def _backfill_id(month: int) -> str:
    return f"backfill-{month}"
