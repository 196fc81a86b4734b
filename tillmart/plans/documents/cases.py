"""Trace document chains and detect duplicate return documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from tillmart.operators.graphs import find_roots
from tillmart.operators.joins import join_aggregated
from tillmart.plans.documents.reading import read_deduplicated_lines, returns
from tillmart.scratch import materialize
from tillmart.sources import Source, Tables


def document_chain_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Follow each document's origin links to its root document.

    The outcome is ``dangling`` if the root references a missing document, ``cycle`` if the links
    lead to a cycle, and ``complete`` otherwise.
    """
    links = Tables(spark, source).read(
        "vista_documento", "cod_documento", "cod_documento_origen"
    )
    outcome = (
        when(col("root").isNull(), "cycle")
        .when(col("dangling"), "dangling")
        .otherwise("complete")
    )
    return find_roots(links.toDF("node", "parent")).select(
        col("node").alias("cod_documento"),
        col("root").alias("root_documento"),
        col("depth").cast("int"),
        outcome.alias("outcome"),
    )


def duplicate_return_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Find potential double refunds: returns with the same account, date, products and quantities as an earlier one."""
    tables = Tables(spark, source)
    headers = returns(tables, "cod_cuenta", "fecha_documento").dropna()
    headers = headers.withColumn("day", col("fecha_documento").cast("date"))
    multi_return_days = (
        headers.groupBy("cod_cuenta", "day").count().filter(col("count") > 1)
    )
    candidates = join_aggregated(
        headers, multi_return_days, ["cod_cuenta", "day"], "left_semi"
    )
    documents = materialize(
        read_deduplicated_lines(tables, candidates, "cod_producto", "cantidad")
        .groupBy(*candidates.columns)
        .agg(
            count("*").alias("return_lines"),
            _content_digest("cod_producto", "cantidad").alias("content"),
        ),
        "return-contents",
    )
    match_keys = ["cod_cuenta", "day", "return_lines", "content"]
    groups = documents.groupBy(*match_keys).agg(
        F.min(struct("fecha_documento", "cod_documento"))["cod_documento"].alias(
            "original_documento"
        ),
        count("*").alias("group_size"),
    )
    return (
        join_aggregated(documents, groups.filter("group_size > 1"), match_keys)
        .filter("cod_documento != original_documento")
        .select("cod_documento", "original_documento", "group_size", "return_lines")
    )


def _content_digest(*columns: str) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent 180-bit hash.

    The hash sums slices of each row's SHA-256. Unlike a sorted list of rows, it has a fixed size
    and supports partial aggregation across tasks, regardless of document length.
    """
    digest = sha2(to_json(struct(*columns)), 256)
    slices = (
        conv(substring(digest, start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16, 31)
    )
    return array(*map(F.sum, slices))
