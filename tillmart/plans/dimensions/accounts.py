"""Map customer accounts to clients by business key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tillmart.functions.clock import descending_time_key
from tillmart.functions.keys import client_key


def with_business_key(accounts: DataFrame) -> DataFrame:
    """Derive ``business_key`` from the identification number and drop accounts where it is null or empty."""
    return accounts.withColumn(
        "business_key", client_key("numero_identificacion")
    ).filter("business_key != ''")


def get_latest_accounts(accounts: DataFrame) -> DataFrame:
    """Return the most recently modified account and the account count per business key. Supports streaming input.

    Null modification dates sort last, and ties are broken by the lowest ``cod_cuenta``.
    """
    modified_at = col("fecha_modificacion")
    sort_keys = [
        modified_at.isNull().alias("undated"),
        descending_time_key(modified_at).alias("age"),
        "cod_cuenta",
    ]
    return (
        with_business_key(accounts)
        .groupBy("business_key")
        .agg(
            F.min(struct(*sort_keys, "nombre", modified_at)).alias("latest"),
            count("*").alias("accounts"),
        )
        .select(
            "business_key",
            "latest.cod_cuenta",
            "latest.nombre",
            "latest.fecha_modificacion",
            "accounts",
        )
    )
