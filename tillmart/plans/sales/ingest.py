"""Ingest POS dBase files into typed tables and chart datasets."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import DecimalType, StructType

from tillmart.operators.columns import drop_columns, nans_to_nulls
from tillmart.plans.sales.rankings import get_top_products, product_sales_summary
from tillmart.scratch import scratch_path, temporary_scratch
from tillmart.sinks import Table, Target, publish
from tillmart.sources import DbfFiles, Source, Tables
from tillmart.sources.dbf import read_appended_records, read_dbf
from tillmart.sources.schemas import DAY, FLAG, INT, TEXT, columns

SALES_FILE_SCHEMA = columns(
    cod_produc=TEXT,
    cantidad=DecimalType(14, 3),
    valorbase=DecimalType(18, 2),
    fecha=DAY,
)
PRODUCT_FILE_SCHEMA = columns(
    cod_produc=TEXT, descripcio=TEXT, esgratuito=FLAG, venta1=DecimalType(14, 2)
)

# Maps each ranking name to the sales summary column it ranks by.
RANKINGS = {"quantity": "cantidad", "mean_value": "valorbase"}


def ingest_sales(
    spark: SparkSession, files: str | os.PathLike, target: Target | None = None
) -> DataFrame:
    """Overwrite the sales table with the records from a dBase file or a directory of dBase files."""
    return publish(read_dbf(spark, files, SALES_FILE_SCHEMA), target, "till-sales")


def append_sales(
    spark: SparkSession, files: str | os.PathLike, target: Target
) -> DataFrame:
    """Incrementally load records from new files and records appended to existing files.

    Each row is tagged with the ``run_no`` that wrote it. File offsets are committed together with the rows, so a
    failed run neither loses nor duplicates records. Returns the full table.
    """
    sales = Table(
        spark, target, schema=StructType([*columns(run_no=INT), *SALES_FILE_SCHEMA])
    )
    run_no = sales.marks.get("runs", 0) + 1
    records, offsets = read_appended_records(
        spark, files, SALES_FILE_SCHEMA, sales.marks.get("files", {})
    )
    with sales.change(marks={"runs": run_no, "files": offsets}) as transaction:
        if offsets != sales.marks.get("files", {}):
            transaction.add(records.withColumn("run_no", lit(run_no)))
    return sales.read()


def ingest_products(
    spark: SparkSession, files: str | os.PathLike, target: Target | None = None
) -> DataFrame:
    """Overwrite the product table with the records from the POS product file."""
    return publish(read_dbf(spark, files, PRODUCT_FILE_SCHEMA), target, "till-products")


def rank_products_from_files(
    spark: SparkSession,
    sales_path: str | os.PathLike,
    products_path: str | os.PathLike,
    reports: Sequence[str] = tuple(RANKINGS),
    target: Target | None = None,
) -> DataFrame:
    """Write one chart table per requested ranking under ``target``, reading the dBase files only once.

    Returns the union of these tables, with a ``report`` column identifying the ranking.
    """
    if not reports or not set(reports) <= RANKINGS.keys():
        raise ValueError(
            f"Can't run the reports {list(reports)}; choose from {', '.join(RANKINGS)}"
        )
    target = os.fspath(target or scratch_path(spark, "rankings"))
    files = {"venta01": DbfFiles(sales_path), "producto": DbfFiles(products_path)}
    chart_tables = []
    with temporary_scratch(spark, "sales-summary") as scratch:
        summary = scratch.keep(product_sales_summary(spark, files))
        for report in dict.fromkeys(reports):
            top_products = get_top_products(
                summary.withColumnRenamed(RANKINGS[report], "measure"), "measure"
            )
            chart_tables.append(
                publish(
                    top_products.select(lit(report).alias("report"), "*"),
                    f"{target}/{report}",
                    report,
                )
            )
    return reduce(DataFrame.union, chart_tables)


def clean_sales(sales: DataFrame) -> DataFrame:
    """Prepare sales for a SQL target by dropping the dBase system column and replacing NaN with null."""
    return nans_to_nulls(drop_columns(sales, "_nullflags"))


def sales_nan_to_null(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Write the cleaned sales to a table."""
    return publish(
        clean_sales(Tables(spark, source).read("venta01")), target, "clean-sales"
    )
