"""Remove documents that are no longer returns from the fact table. Loads never read them, so they can't do this."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, explode, isnull, lit, when
from pyspark.sql.types import StructType

from tillmart.functions.codes import RETURN_TYPE, has_type
from tillmart.operators.columns import collect_calendar_keys
from tillmart.plans.returns_fact.table import (
    DOCUMENT_KEY,
    MONTH_KEY,
    STORED_SCHEMA,
    FactTable,
)
from tillmart.scratch import temporary_scratch
from tillmart.sinks import Table, Target
from tillmart.sources import Source, Tables
from tillmart.sources.schemas import TEXT, columns

log = logging.getLogger(__name__)


def get_retraction_table(spark: SparkSession, path: Target) -> Table:
    """Return the table that archives retracted fact rows, with the removal reason in ``outcome``."""
    return Table(
        spark,
        path,
        schema=StructType([*columns(outcome=TEXT), *STORED_SCHEMA]),
        partition_by=MONTH_KEY,
    )


def retract_documents(
    source: Source,
    fact: FactTable,
    retractions: Table,
    document_type: str = RETURN_TYPE,
) -> None:
    """Move the rows of documents whose header is now ``deleted`` or ``retyped`` to the retraction table.

    Only document keys are compared, and only the affected month partitions are rewritten. Rows are archived before
    removal, skipping surrogate keys that are already archived, so an interrupted run can safely be retried.
    """
    headers = Tables(fact.spark, source).read(
        "vista_documento", "cod_documento", "cod_documento_tipo"
    )
    is_return = coalesce(has_type(document_type), lit(False)).alias("is_return")
    source_docs = headers.select(col("cod_documento").alias(DOCUMENT_KEY), is_return)
    fact_docs = (
        fact.read().groupBy(DOCUMENT_KEY).agg(collect_set(MONTH_KEY).alias("months"))
    )
    outcome = (
        when(isnull("is_return"), "deleted")
        .when(~col("is_return"), "retyped")
        .alias("outcome")
    )

    with temporary_scratch(fact.spark, "retraction") as scratch:
        classified_docs = fact_docs.join(source_docs, DOCUMENT_KEY, "left").select(
            DOCUMENT_KEY, "months", outcome
        )
        stale_docs, stale_count = scratch.keep_counting(
            classified_docs.dropna(subset="outcome")
        )
        if stale_count:
            months = collect_calendar_keys(stale_docs, explode("months"))
            fact_rows = fact.read_partitions(months)
            stale_rows = fact_rows.join(stale_docs.drop("months"), DOCUMENT_KEY)
            retractions.append(
                stale_rows.join(
                    retractions.read_partitions(months), "devolucion_clave", "left_anti"
                )
            )
            fact.replace_partitions(
                months, fact_rows.join(stale_docs, DOCUMENT_KEY, "left_anti")
            )
    log.info("Retracted %d documents", stale_count)
