"""A common interface for reading input tables from any source."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol, Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmart.errors import ConfigurationError
from tillmart.files import Location
from tillmart.operators.columns import conform_to_schema, require_columns
from tillmart.sinks.table import Table
from tillmart.sources import schemas
from tillmart.sources.dbf import read_dbf


class TableStore(Protocol):
    """A storage backend for input tables."""

    def read_table(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> DataFrame:
        """Read the columns in ``schema`` with their declared types. Raise if a column is missing."""

    def column_names(self, spark: SparkSession, table: str) -> list[str]:
        """Return all column names of the stored table, including undeclared ones."""


TableSource = TableStore | DataFrame | str | os.PathLike

# The input to every job: one source for all tables, or a mapping from table name to source.
Source = Union[TableSource, Mapping[str, TableSource], "Tables"]


@dataclass(frozen=True)
class ParquetFolder:
    """A directory with one ``<table>.parquet`` file, dataset or job output per table. The default for plain paths."""

    path: str | os.PathLike

    def read_table(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> DataFrame:
        location = Location(spark, f"{os.fspath(self.path)}/{table}.parquet")
        if Table(spark, location.uri).version:
            return StoredTable(location.uri).read_table(spark, table, schema)
        # With an explicit schema, Spark would silently read a missing column as nulls.
        if not set(schema.names) <= set(location.parquet_columns()):
            require_columns(
                spark.read.parquet(location.uri).columns, schema.names, location.uri
            )
        return spark.read.schema(schema).parquet(location.uri)

    def column_names(self, spark: SparkSession, table: str) -> list[str]:
        uri = f"{os.fspath(self.path)}/{table}.parquet"
        stored_table = Table(spark, uri)
        return (
            stored_table.read() if stored_table.version else spark.read.parquet(uri)
        ).columns


@dataclass(frozen=True)
class StoredTable:
    """Another job's output table, at its latest version as of each read."""

    path: str | os.PathLike

    def read_table(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> DataFrame:
        return conform_to_schema(
            Table(spark, self.path).read(), schema, os.fspath(self.path)
        )

    def column_names(self, spark: SparkSession, table: str) -> list[str]:
        return Table(spark, self.path).read().columns


@dataclass(frozen=True)
class CatalogSchema:
    """Tables or views in a Spark catalog schema. Tables bucketed by their join keys join without a shuffle."""

    name: str

    def read_table(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> DataFrame:
        return conform_to_schema(
            spark.table(f"{self.name}.{table}"), schema, f"{self.name}.{table}"
        )

    def column_names(self, spark: SparkSession, table: str) -> list[str]:
        return spark.table(f"{self.name}.{table}").columns


@dataclass(frozen=True)
class DbfFiles:
    """A till table stored as a dBase file or a directory of dBase files."""

    path: str | os.PathLike

    def read_table(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> DataFrame:
        return read_dbf(spark, self.path, schema)

    def column_names(self, spark: SparkSession, table: str) -> list[str]:
        return read_dbf(spark, self.path).columns


def by_system(
    operational: TableSource | None = None,
    warehouse: TableSource | None = None,
    tills: TableSource | None = None,
) -> dict[str, TableSource]:
    """Map each table to the source given for the system that owns it."""
    systems = [
        (schemas.OPERATIONAL_SCHEMAS, operational),
        (schemas.WAREHOUSE_SCHEMAS, warehouse),
        (schemas.TILL_SCHEMAS, tills),
    ]
    return {
        table: source
        for tables, source in systems
        if source is not None
        for table in tables
    }


class Tables:
    """A job's input tables, each read with its declared schema."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        if isinstance(source, Tables):
            source = source._places
        self._places = (
            dict(source)
            if isinstance(source, Mapping)
            else dict.fromkeys(schemas.SCHEMAS, source)
        )
        if unknown_tables := self._places.keys() - schemas.SCHEMAS.keys():
            raise ConfigurationError(
                f"A source is given for {', '.join(sorted(unknown_tables))}, which no job reads"
            )

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, or all declared columns by default."""
        schema = schemas.get_schema(table, columns)
        source = self.place_of(table)
        if isinstance(source, DataFrame):
            return conform_to_schema(source, schema, table)
        return source.read_table(self.spark, table, schema)

    def column_names(self, table: str) -> list[str]:
        """Return all column names of the source table, including undeclared ones."""
        source = self.place_of(table)
        return (
            source.columns
            if isinstance(source, DataFrame)
            else source.column_names(self.spark, table)
        )

    def bucket_columns(self, table: str) -> list[str]:
        """Return the bucket columns of a Spark catalog table, or an empty list for other sources."""
        source = self.place_of(table)
        if not isinstance(source, CatalogSchema):
            return []
        return [
            column.name
            for column in self.spark.catalog.listColumns(f"{source.name}.{table}")
            if column.isBucket
        ]

    def place_of(self, table: str) -> TableStore | DataFrame:
        if table not in self._places:
            raise ConfigurationError(
                f"This job reads {table}, and no source is given for it"
            )
        source = self._places[table]
        return (
            ParquetFolder(source) if isinstance(source, (str, os.PathLike)) else source
        )

    def replacing(self, **overrides: TableSource) -> Tables:
        """Return a copy with the sources of the given tables overridden."""
        return Tables(self.spark, self._places | overrides)
