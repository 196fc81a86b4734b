"""Identity resolution: group accounts by customer and fuzzy-match mistyped identification numbers to clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    lower,
    posexplode,
    struct,
    trim,
    when,
)

from tillmart.functions.keys import canonical, client_key
from tillmart.operators.graphs import connected_components
from tillmart.operators.joins import join_aggregated
from tillmart.operators.spelling import find_one_edit_matches
from tillmart.plans.dimensions.accounts import with_business_key
from tillmart.scratch import materialize
from tillmart.sources import Source, Tables


def unmatched_client_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """For each account with no matching client, suggest a client whose key is at edit distance 1, if any."""
    tables = Tables(spark, source)
    clients = (
        tables.read("dim_cliente", "cliente_clave", "cliente_clave_alterna")
        .groupBy(canonical("cliente_clave_alterna").alias("business_key"))
        .agg(F.min("cliente_clave").alias("cliente_clave"))
        .filter("business_key != ''")
    )
    accounts = with_business_key(
        tables.read("cuenta", "cod_cuenta", "numero_identificacion")
    )
    unmatched = join_aggregated(accounts, clients, "business_key", "left_anti")
    suggestions = (
        find_one_edit_matches(
            unmatched.select("business_key").distinct(), clients, "business_key"
        )
        .groupBy("business_key")
        .agg(
            count("*").alias("candidates"),
            F.min(struct("neighbour", "cliente_clave")).alias("best"),
        )
    )
    return join_aggregated(unmatched, suggestions, "business_key", "left").select(
        "cod_cuenta",
        "business_key",
        coalesce("candidates", lit(0)).alias("candidates"),
        col("best.neighbour").alias("suggested_key"),
        "best.cliente_clave",
    )


def account_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into connected components linked by a shared identification number, phone or email.

    The group ID is its lowest account code. Empty values and all-zero placeholder phone numbers are ignored.
    """
    accounts = Tables(spark, source).read(
        "cuenta", "cod_cuenta", "numero_identificacion", "telefono", "correo"
    )
    phone = trim("telefono")
    match_keys = array(
        client_key("numero_identificacion"),
        when(phone.rlike("[^0]"), phone),
        lower(trim("correo")),
    )
    identifiers = accounts.select(
        col("cod_cuenta").alias("a"), posexplode(match_keys).alias("kind", "value")
    )
    identifiers = identifiers.filter("value != ''")

    # Linking accounts that share an identifier to the lowest one connects them all with one edge per account.
    min_accounts = identifiers.groupBy("kind", "value").agg(
        F.min("a").alias("b"), count("*").alias("holders")
    )
    edges = join_aggregated(
        identifiers, min_accounts.filter("holders > 1"), ["kind", "value"]
    ).select("a", "b")

    members = materialize(
        connected_components(edges).toDF("cod_cuenta", "component"), "account-groups"
    )
    groups = members.groupBy("component").agg(
        F.min("cod_cuenta").alias("lowest"), count("*").alias("size")
    )
    return accounts.join(
        join_aggregated(members, groups, "component"), "cod_cuenta", "left"
    ).select(
        "cod_cuenta",
        coalesce("lowest", "cod_cuenta").alias("group_cuenta"),
        coalesce("size", lit(1)).alias("group_size"),
    )
