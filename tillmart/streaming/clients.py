"""A streaming job that maintains the latest record per customer from out-of-order account records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmart.plans.dimensions.accounts import get_latest_accounts
from tillmart.sinks import Table, Target
from tillmart.sources.schemas import LONG, TEXT, TIMESTAMP_NTZ, columns
from tillmart.streaming.runner import start_upsert_stream

CUSTOMER_SCHEMA = columns(
    business_key=TEXT,
    cod_cuenta=TEXT,
    nombre=TEXT,
    fecha_modificacion=TIMESTAMP_NTZ,
    accounts=LONG,
)


def get_customer_table(spark: SparkSession, path: Target) -> Table:
    return Table(spark, path, schema=CUSTOMER_SCHEMA, keys=["business_key"])


def start_latest_clients_stream(
    accounts: DataFrame, target: Target, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each customer's most recently modified account.

    An older record that arrives late only updates the account count.
    """
    return start_upsert_stream(
        get_latest_accounts(accounts),
        get_customer_table(accounts.sparkSession, target),
        target,
        trigger_interval,
    )
