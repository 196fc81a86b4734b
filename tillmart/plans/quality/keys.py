"""Checks for duplicate keys, orphaned foreign keys, sequence gaps and key skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    spark_partition_id,
    struct,
    substring_index,
    when,
)

from tillmart.functions.keys import canonical
from tillmart.operators.running import before, with_running_aggregates
from tillmart.sources import Source, Tables
from tillmart.sources.schemas import get_schema

DIMENSIONS = ("dim_empleado", "dim_cliente", "dim_producto")

# Every foreign key that the jobs join on, as (child table, foreign key column, parent table).
FOREIGN_KEYS = {
    "line_document": ("vista_documento_detalle", "cod_documento", "vista_documento"),
    "tax_line": (
        "documento_detalle_impuesto",
        "cod_documento_detalle",
        "vista_documento_detalle",
    ),
    "document_account": ("vista_documento", "cod_cuenta", "cuenta"),
    "document_contact": ("vista_documento", "cod_responsable", "contacto"),
    "call_date": (
        "fact_atencion_telefonica",
        "atencion_telefonica_fecha_clave",
        "dim_fecha",
    ),
    "sale_product": ("venta01", "cod_produc", "producto"),
}

_DOCUMENT_NUMBER_PATTERN = r"\A[^-]+-[0-9]{1,18}\z"

# Tracking this many products keeps a sketch's count error below 0.05% of its input rows.
_MAX_TRACKED_PRODUCTS = 12_000
_NUM_SKETCH_SHARDS = 256


def dimension_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate business keys in each dimension, which cause fact rows to fan out."""
    tables = Tables(spark, source)
    dimension_keys = (
        tables.read(name, *get_schema(name).names[:2])
        .toDF("clave", "spelling")
        .withColumn("dimension_name", lit(name))
        for name in DIMENSIONS
    )
    return (
        reduce(DataFrame.union, dimension_keys)
        .dropna(subset="spelling")
        .groupBy("dimension_name", canonical("spelling").alias("business_key"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("spelling").alias("spellings"),
            F.min("clave").alias("lowest_clave"),
            F.max("clave").alias("highest_clave"),
        )
        .filter("row_count > 1")
    )


def source_orphan_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned references for every foreign key that the jobs join on."""
    tables = Tables(spark, source)
    return reduce(
        DataFrame.union,
        (_check_foreign_key(tables, name, *fk) for name, fk in FOREIGN_KEYS.items()),
    )


def document_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps and duplicates in each document number series."""
    prefixed_number = col("prefijo_numero")
    number = col("number")
    doc_count = col("documents")
    number_counts = (
        Tables(spark, source)
        .read("vista_documento", "prefijo_numero")
        .filter(prefixed_number.rlike(_DOCUMENT_NUMBER_PATTERN))
        .groupBy(
            substring_index(prefixed_number, "-", 1).alias("series"),
            substring_index(prefixed_number, "-", -1).try_cast("long").alias("number"),
        )
        .agg(count("*").alias("documents"))
    )
    gap_start = col("previous") + 1
    finding_schema = "struct<first_number: long, last_number: long, finding: string, documents: long>"
    gap = when(
        gap_start < number,
        struct(gap_start, number - 1, lit("gap"), lit(0)).cast(finding_schema),
    )
    duplicate = when(
        doc_count > 1,
        struct(number, number, lit("repeat"), doc_count).cast(finding_schema),
    )
    return (
        with_running_aggregates(
            number_counts, ["series"], [number], previous=before(F.max, number)
        )
        .select("series", inline(array(gap, duplicate)))
        .dropna(subset="finding")
    )


def frequent_products_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find products on at least 0.5% of all document lines, with a count error of at most 0.05% of all lines.

    These are the hot keys in every join on product. They are found in one pass using fixed-size sketches, merged
    in shards so that no single task receives every partial sketch. Products down to 0.4% may also be included.
    """
    lines = (
        Tables(spark, source).read("vista_documento_detalle", "cod_producto").dropna()
    )
    sketch = F.expr(
        f"approx_top_k(code, {_MAX_TRACKED_PRODUCTS}, {_MAX_TRACKED_PRODUCTS})"
    )
    shards = (
        lines.select(
            canonical("cod_producto").alias("code"),
            (spark_partition_id() % _NUM_SKETCH_SHARDS).alias("lane"),
        )
        .groupBy("lane")
        .agg(sketch.alias("top"), count("*").alias("rows"))
    )
    # Append each shard's exact row count as a sentinel item with a null code.
    sentinel = struct(
        lit(None).cast("string").alias("item"), col("rows").alias("count")
    )
    counts = (
        shards.select(inline(array_append("top", sentinel)))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
    # At most 250 products can each have a 0.4% share, so keep only the top 250 plus the total row.
    top_counts = counts.orderBy(desc("count"), "item").limit(251)
    top_counts = top_counts.withColumn(
        "total", F.max("count").over(Window.partitionBy())
    )
    frequent_products = top_counts.filter(
        col("item").isNotNull() & (col("count") >= 0.0045 * col("total"))
    )
    return frequent_products.toDF("cod_producto", "estimated_rows", "total_rows")


def _check_foreign_key(
    tables: Tables, fk_name: str, child: str, fk_col: str, parent: str
) -> DataFrame:
    """Count null and orphaned keys with a union and aggregation, avoiding the skew and fan-out of a join."""
    child_keys = tables.read(child, fk_col).select(
        col(fk_col).alias("value"), lit(False).alias("is_parent")
    )
    parent_keys = (
        tables.read(parent, get_schema(parent).names[0])
        .toDF("value")
        .withColumn("is_parent", lit(True))
    )
    key_counts = (
        child_keys.union(parent_keys)
        .groupBy("value")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            bool_or("is_parent").alias("has_parent"),
        )
    )
    rows = col("rows")
    is_null = col("value").isNull()
    is_orphan = ~is_null & ~col("has_parent")
    metrics = {
        "child_rows": rows,
        "null_rows": when(is_null, rows),
        "orphan_rows": when(is_orphan, rows),
    }
    return key_counts.agg(
        lit(fk_name).alias("link_name"),
        *(coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in metrics.items()),
        count_if(is_orphan).alias("orphan_values"),
    )
