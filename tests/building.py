"""Helpers for building small input tables from dictionaries. Columns omitted from a row default to null."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmart.functions.codes import INVOICE_TYPE, RETURN_TYPE
from tillmart.sources.schemas import SCHEMAS


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table. Timestamps may be given as ISO strings, and decimals as strings or numbers."""
    arrow_schema = to_arrow_schema(schema)
    typed_rows = [
        {
            name: _coerce_value(value, arrow_schema.field(name).type)
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, arrow_schema)


def make_df(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        make_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    assert rows.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        write_file(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def a_return(code: str, dated: str | None = "2024-08-01 10:00", **more) -> dict:
    header = {
        "cod_documento": code,
        "cod_documento_tipo": RETURN_TYPE,
        "fecha_documento": dated,
    }
    return header | {"fecha_registro": dated or "2024-08-01"} | more


def make_invoice(code: str, dated: str | None = "2024-07-01 10:00", **more) -> dict:
    return a_return(code, dated, cod_documento_tipo=INVOICE_TYPE, **more)


def make_line(
    code: str, document_code: str, product_code: str | None = "P", **more
) -> dict:
    """Build a line item for one unit with a net value of 11, unless overridden in ``more``."""
    line = {
        "cod_documento_detalle": code,
        "cod_documento": document_code,
        "cod_producto": product_code,
    }
    return line | {"cantidad": 1, "precio_bruto_unidad": 10, "iva_unidad": 1} | more


def make_dimension_rows(dimension: str, *business_keys: str | None) -> list[dict]:
    """Build ``dim_<dimension>`` rows with sequential surrogate keys starting at 1."""
    return [
        {f"{dimension}_clave": n, f"{dimension}_clave_alterna": key}
        for n, key in enumerate(business_keys, 1)
    ]


def make_call(
    key: int,
    start: str | None,
    status: str | None = "Contestada",
    phone: str | None = "1",
    **more,
) -> dict:
    call = {"atencion_telefonica_clave": key, "atencion_telefonica_estado": status}
    return call | {"inicio": start, "telefono": phone} | more


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config values, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _coerce_value(value, arrow_type: pa.DataType):
    if value is not None and pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(value)
    return value
