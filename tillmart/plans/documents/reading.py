"""Header and line readers shared by all document reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillmart.functions.amounts import exact_sum, line_net
from tillmart.functions.codes import INVOICE_TYPE, RETURN_TYPE, has_type
from tillmart.functions.keys import canonical
from tillmart.operators.copies import HotKeyDeduplicator
from tillmart.operators.joins import join_distinct
from tillmart.operators.sizing import run_with_sized_partitions
from tillmart.sources import Tables

NET_COLUMNS = ("cantidad", "precio_bruto_unidad", "iva_unidad")


def returns(tables: Tables, *columns: str) -> DataFrame:
    """Read ``cod_documento`` and ``columns`` from all return headers, regardless of status or date."""
    return (
        _headers(tables, columns)
        .filter(has_type(RETURN_TYPE))
        .drop("cod_documento_tipo")
    )


def read_invoices(tables: Tables, *columns: str) -> DataFrame:
    return (
        _headers(tables, columns)
        .filter(has_type(INVOICE_TYPE))
        .drop("cod_documento_tipo")
    )


def read_returns_and_invoices(tables: Tables, *columns: str) -> DataFrame:
    """Read return and invoice headers in a single scan, adding an ``is_return`` flag."""
    headers = _headers(tables, columns).filter(
        canonical("cod_documento_tipo").isin(RETURN_TYPE, INVOICE_TYPE)
    )
    return headers.select(
        "cod_documento", *columns, has_type(RETURN_TYPE).alias("is_return")
    )


def read_deduplicated_lines(
    tables: Tables, headers: DataFrame, *columns: str
) -> DataFrame:
    """Read ``columns`` from the document lines and join them to ``headers``. Product codes are canonicalized.

    The source contains duplicate lines, always exact copies, which are removed here. Existing bucketing by
    document is preserved.
    """
    if tables.bucket_columns("vista_documento_detalle") == ["cod_documento"]:
        return read_raw_lines(tables, headers, *columns).distinct()
    return join_distinct(read_all_raw_lines(tables, *columns), headers, "cod_documento")


def read_raw_lines(tables: Tables, headers: DataFrame, *columns: str) -> DataFrame:
    """Like ``read_deduplicated_lines``, but duplicates may remain. Use for duplicate-insensitive aggregates."""
    return read_all_raw_lines(tables, *columns).join(headers, "cod_documento")


def read_all_raw_lines(tables: Tables, *columns: str) -> DataFrame:
    """Read the lines of all documents. Only hot keys are deduplicated, so other duplicates may remain."""
    lines = tables.read(
        "vista_documento_detalle", "cod_documento_detalle", "cod_documento", *columns
    )
    lines = HotKeyDeduplicator(lines, "cod_documento").collapsed.select(*lines.columns)
    if "cod_producto" in columns:
        lines = lines.withColumn("cod_producto", canonical("cod_producto"))
    return lines


def with_net_value(tables: Tables, headers: DataFrame) -> DataFrame:
    """Add ``net``, the total net value of each document's lines, or null if the document has no lines."""
    lines = read_deduplicated_lines(
        tables, headers.select("cod_documento"), *NET_COLUMNS
    )
    return headers.join(
        lines.groupBy("cod_documento").agg(exact_sum(line_net()).alias("net")),
        "cod_documento",
        "left",
    )


def partition_by_document_volume(tables: Tables, report: DataFrame) -> DataFrame:
    """Run a report with bounded partition sizes. Use when it may have as many groups as there are headers or lines."""
    inputs = (
        tables.read(table, "cod_documento")
        for table in ("vista_documento", "vista_documento_detalle")
    )
    return run_with_sized_partitions(report, *inputs)


def _headers(tables: Tables, columns: tuple[str, ...]) -> DataFrame:
    return tables.read(
        "vista_documento", "cod_documento", "cod_documento_tipo", *columns
    )
