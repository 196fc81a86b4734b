"""Full query exports and incremental table exports to files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillmart.sinks import Table, Target, publish
from tillmart.sources.database import Database, FilteredTable
from tillmart.sources.schemas import get_schema

log = logging.getLogger(__name__)

CALLS_TABLE = "fact_atencion_telefonica"
CALL_COLUMNS = (
    "atencion_telefonica_clave",
    "atencion_telefonica_fecha_clave",
    "atencion_telefonica_estado",
)
_HIGH_WATERMARK_KEY = "highest_copied_key"


def export_query(
    spark: SparkSession,
    database: str,
    query: str,
    target: Target | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Run a SELECT on a configured database and overwrite the table at ``target`` with the result.

    Set ``split_by`` to an integer or GUID column of the result to partition the read across several connections.
    """
    return publish(
        Database.named(spark, database).query(spark, query, split_by),
        target,
        "query-export",
    )


def snapshot_calls(
    spark: SparkSession, target: Target, database: str = "warehouse"
) -> DataFrame:
    """Append calls with keys above the high watermark to the table at ``target`` and return the full table.

    The watermark is committed atomically with the rows, so a failed run neither loses nor duplicates calls. The
    upper bound is fixed before the copy starts, so calls that arrive during it are picked up by the next run.
    """
    warehouse = Database.named(spark, database)
    schema = get_schema(CALLS_TABLE, CALL_COLUMNS)
    key = warehouse.column_name(spark, CALLS_TABLE, "atencion_telefonica_clave")
    snapshot = Table(spark, target, schema=schema)
    high_watermark = snapshot.marks.get(_HIGH_WATERMARK_KEY)

    pending = FilteredTable(
        warehouse,
        f"{key} IS NOT NULL" if high_watermark is None else f"{key} > {high_watermark}",
    )
    key_range = warehouse.key_range(spark, pending.relation(CALLS_TABLE), key)
    if key_range.rows:
        batch = FilteredTable(
            warehouse, f"{key} BETWEEN {key_range.lowest} AND {key_range.highest}"
        )
        snapshot.append(
            batch.read_table(spark, CALLS_TABLE, schema),
            marks={_HIGH_WATERMARK_KEY: key_range.highest},
        )
    log.info("Copied %d new calls", key_range.rows)
    return snapshot.read()
