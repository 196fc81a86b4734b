"""Parallel JDBC reads from SQL databases."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillmart.errors import ConfigurationError, SchemaError
from tillmart.operators.columns import conform_to_schema, require_columns
from tillmart.session import is_single_process
from tillmart.sources.schemas import get_schema

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.tillmart.database"
_READ_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_EMBEDDED_URLS = ("jdbc:derby:", "jdbc:h2:mem:", "jdbc:hsqldb:mem:", "jdbc:sqlite:")
# A Derby database in an archive is read-only and takes no lock, so any number of processes can open it.
_ARCHIVE_URL = "jdbc:derby:jar:"
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z")
_BUCKETS_PER_PROBE = 64
# Match string literals, quoted identifiers and comments first, as they may contain anything; then words and parentheses.
_SQL_TOKEN_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|\[[^]]*]|--[^\n]*|/\*.*?\*/|\w+|[()]""", re.DOTALL
)


class KeyRange(NamedTuple):
    lowest: int
    highest: int
    rows: int


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC.

    ``properties`` are passed to Spark's JDBC reader and writer (``user``, ``password`` and so on).
    ``connections`` limits the concurrent connections per read or write. With ``pascal_case``, the table
    ``vista_documento`` resolves to ``VistaDocumento``. Columns resolve under either naming convention.
    ``indexed`` means the tables' keys are indexed, so semi-joins can be pushed down to the database.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    pascal_case: bool = True
    indexed: bool = False

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Database:
        """The database that the settings ``spark.tillmart.database.<name>.*`` describe.

        ``url`` is required; ``connections``, ``pascalCase`` and ``indexed`` are optional; others are properties.
        """
        prefix = f"{SETTINGS_PREFIX}.{name}."
        spark_conf = spark.conf.getAll
        settings = {
            key.removeprefix(prefix): spark_conf[key]
            for key in spark_conf
            if key.startswith(prefix)
        }
        if "url" not in settings:
            raise ConfigurationError(
                f"No database is named {name}: {prefix}url is not set"
            )
        url = settings.pop("url")
        connections = int(settings.pop("connections", cls.connections))
        pascal_case = settings.pop("pascalCase", "true").lower() == "true"
        indexed = settings.pop("indexed", "false").lower() == "true"
        if (
            url.startswith(_EMBEDDED_URLS)
            and "://" not in url
            and not url.startswith(_ARCHIVE_URL)
        ):
            message = f"The database {name} is embedded: it is visible only to this job's own process"
            if not is_single_process(spark):
                raise ConfigurationError(
                    f"{message}, and executors need a database server"
                )
            log.warning(message)
        return cls(url, settings, connections, pascal_case, indexed)

    def table_name(self, table: str) -> str:
        return table.title().replace("_", "") if self.pascal_case else table

    def column_name(self, spark: SparkSession, table: str, column: str) -> str:
        """Return the column's name in the database, quoted for use in SQL."""
        db_schema = spark.read.jdbc(
            self.url, self.table_name(table), properties=dict(self.properties)
        ).schema
        return quote_identifier(
            resolve_fields(db_schema, [column], self.table_name(table))[0].name
        )

    def read_table(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> DataFrame:
        """Read the columns in ``schema``, range-partitioned by the table's key. Filters are pushed down."""
        return self.read(
            spark, self.table_name(table), schema, split_by=get_schema(table).names[0]
        )

    def column_names(self, spark: SparkSession, table: str) -> list[str]:
        return self.read(spark, self.table_name(table)).columns

    def query(
        self, spark: SparkSession, select: str, split_by: str | None = None
    ) -> DataFrame:
        """Return a SELECT's rows, unordered. Set ``split_by`` to an integer or string key to read in parallel."""
        with_clause, select = split_cte_and_select(select)
        database = (
            replace(self, properties={**self.properties, "prepareQuery": with_clause})
            if with_clause
            else self
        )
        return database.read(spark, to_subquery(select), split_by=split_by)

    def read(
        self,
        spark: SparkSession,
        relation: str,
        schema: StructType | None = None,
        split_by: str | None = None,
    ) -> DataFrame:
        """Read any relation that is valid in a FROM clause."""
        options = {**_READ_OPTIONS, **self.properties}
        db_schema = spark.read.jdbc(self.url, relation, properties=options).schema
        shifted_columns = find_timezone_shifted_columns(spark, db_schema)
        if shifted_columns:
            log.warning(
                "Executors don't run in UTC, so %s is read as text and filtered only in Spark",
                shifted_columns,
            )
            options["customSchema"] = ", ".join(
                f"`{name}` STRING" for name in shifted_columns
            )
        predicates = None
        if split_by and self.connections > 1:
            predicates = self._splits(
                spark, relation, *resolve_fields(db_schema, [split_by], relation)
            )

        df = spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=options
        )
        df = df.withColumns(
            {name: df[name].cast(TimestampNTZType()) for name in shifted_columns}
        )
        if schema is None:
            return df
        db_fields = resolve_fields(df.schema, schema.names, relation)
        return conform_to_schema(
            df.select(*(f"`{column.name}`" for column in db_fields)).toDF(
                *schema.names
            ),
            schema,
            relation,
        )

    def key_range(self, spark: SparkSession, relation: str, key: str) -> KeyRange:
        """Return an integer column's min, max and non-null count. The bounds are None if it has no values."""
        aggregates = f"MIN({key}) AS lowest, MAX({key}) AS highest, {_overflow_safe_count_sql(key)} AS total"
        min_key, max_key, row_count = self.query(
            spark, f"SELECT {aggregates} FROM {relation}"
        ).collect()[0]
        return KeyRange(min_key, max_key, int(row_count or 0))

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Callable[[str], int]]:
        """Yield a function that executes SQL statements in one transaction. Commit on success, roll back on error."""
        with closing(self._connect(spark)) as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                yield statement.executeLargeUpdate
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _connect(self, spark: SparkSession):
        """Connect through Spark's connection factory, so that drivers added with ``--jars`` are found."""
        jvm = spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "none"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        return (
            jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )

    def _splits(
        self, spark: SparkSession, relation: str, key: StructField
    ) -> list[str]:
        """Build partition predicates. Every row matches exactly one, even if its key is null or malformed."""
        name = quote_identifier(key.name)
        if isinstance(key.dataType, IntegralType):
            boundaries = self._integer_cuts(spark, relation, name)
        elif isinstance(key.dataType, StringType):
            boundaries = [
                to_sql_literal(boundary)
                for boundary in self._text_cuts(spark, relation, name)
            ]
        else:
            raise SchemaError(
                f"A read can't be split by {key.name}: it is neither an integer nor text"
            )
        if not boundaries:
            return ["1 = 1"]
        inner_predicates = [
            f"{name} >= {low} AND {name} < {high}" for low, high in pairwise(boundaries)
        ]
        return [
            f"{name} < {boundaries[0]} OR {name} IS NULL",
            *inner_predicates,
            f"{name} >= {boundaries[-1]}",
        ]

    def _text_cuts(self, spark: SparkSession, relation: str, key: str) -> list[str]:
        """Return evenly spaced partition boundaries for a string key.

        Boundaries are serial numbers if the keys are, and GUIDs otherwise. They sort the same in every collation.
        """
        min_max = self.query(
            spark, f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {relation}"
        ).collect()
        min_key, max_key = ((value or "").rstrip() for value in min_max[0])
        prefix = os.path.commonprefix([min_key, max_key])
        indices = range(1, self.connections)
        first = min_key.removeprefix(prefix)
        last = max_key.removeprefix(prefix)
        if re.fullmatch("[0-9]+", last):
            start = (
                int(first.ljust(len(last), "0")[: len(last)])
                if re.fullmatch("[0-9]+", first)
                else 0
            )
            boundaries = sorted(
                {start + i * (int(last) - start) // self.connections for i in indices}
            )
            return [f"{prefix}{boundary:0{len(last)}}" for boundary in boundaries]
        # GUID strings sort by their first group and SQL Server's uniqueidentifier by its last, so increment both.
        boundaries = [i * 0x10000 // self.connections for i in indices]
        return [
            f"{boundary:04X}0000-0000-0000-0000-{boundary:04X}00000000"
            for boundary in boundaries
        ]

    def _integer_cuts(self, spark: SparkSession, relation: str, key: str) -> list[int]:
        """Return integer boundaries that split the rows into roughly equal partitions.

        Equal-width ranges are skewed when keys have wide gaps. Instead, build a histogram in the database
        and subdivide any bucket that exceeds the target row count per partition.
        """
        full_range = self.key_range(spark, relation, key)
        rows_per_partition = full_range.rows / self.connections
        pending = [full_range]
        boundaries = []
        cumulative_rows = 0
        while pending:
            bucket = pending.pop()
            if bucket.rows > rows_per_partition and bucket.lowest < bucket.highest:
                pending += sorted(
                    self._buckets(spark, relation, key, bucket), reverse=True
                )
                continue
            if cumulative_rows and cumulative_rows >= rows_per_partition * (
                len(boundaries) + 1
            ):
                boundaries.append(bucket.lowest)
            cumulative_rows += bucket.rows
        return boundaries

    def _buckets(
        self, spark: SparkSession, relation: str, key: str, part: KeyRange
    ) -> list[KeyRange]:
        width = (part.highest - part.lowest) // (
            _BUCKETS_PER_PROBE * self.connections
        ) + 1
        keys_sql = f"SELECT {key} AS k, FLOOR({key} / {width}) AS b FROM {relation}"
        keys_sql += f" WHERE {key} BETWEEN {part.lowest} AND {part.highest}"
        aggregates = f"MIN(k) AS lowest, MAX(k) AS highest, {_overflow_safe_count_sql('k')} AS total"
        buckets = self.query(
            spark, f"SELECT {aggregates} FROM ({keys_sql}) bucketed GROUP BY b"
        ).collect()
        return [
            KeyRange(min_key, max_key, int(row_count))
            for min_key, max_key, row_count in buckets
        ]


@dataclass(frozen=True)
class FilteredTable:
    """A database table filtered by a predicate in the database's SQL dialect."""

    database: Database
    condition: str

    def relation(self, table: str) -> str:
        return to_subquery(
            f"SELECT * FROM {self.database.table_name(table)} WHERE {self.condition}"
        )

    def read_table(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> DataFrame:
        return self.database.read(
            spark, self.relation(table), schema, split_by=get_schema(table).names[0]
        )

    def column_names(self, spark: SparkSession, table: str) -> list[str]:
        return self.database.column_names(spark, table)


def split_cte_and_select(statement: str) -> tuple[str, str]:
    """Split a statement into its WITH clause, if any, and its SELECT, dropping an ORDER BY with no limit or offset.

    SQL Server allows neither a WITH clause nor a bare ORDER BY in a subquery.
    """
    top_level_offsets, depth = {}, 0
    for token in _SQL_TOKEN_PATTERN.finditer(statement):
        depth += (token[0] == "(") - (token[0] == ")")
        if not depth:
            top_level_offsets.setdefault(token[0].upper(), token.start())
    start = top_level_offsets.get("SELECT", 0)
    if top_level_offsets.get("WITH", start) >= start:
        start = 0
    limit_keywords = top_level_offsets.keys() & {"TOP", "OFFSET", "FETCH", "LIMIT"}
    return (
        statement[:start],
        statement[start : None if limit_keywords else top_level_offsets.get("ORDER")],
    )


def to_subquery(select: str) -> str:
    return f"({select.strip().removesuffix(';')}\n) selected"


def quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def to_sql_literal(value: str | date) -> str:
    """Format a string as a SQL literal, or a date as a portable JDBC timestamp escape at midnight."""
    return (
        f"{{ts '{value} 00:00:00'}}"
        if isinstance(value, date)
        else "'" + value.replace("'", "''") + "'"
    )


def resolve_fields(
    stored: StructType, names: list[str], relation: str
) -> list[StructField]:
    """Resolve mart column names to database fields: ``cod_cuenta`` to ``CodCuenta``, ``anio`` to ``Año``."""
    fields_by_name = {_normalize_column_name(column.name): column for column in stored}
    require_columns(
        [name for name in names if _normalize_column_name(name) in fields_by_name],
        names,
        relation,
    )
    return [fields_by_name[_normalize_column_name(name)] for name in names]


def find_timezone_shifted_columns(spark: SparkSession, schema: StructType) -> list[str]:
    """Return the TIMESTAMP_NTZ columns that Spark would shift over JDBC: all of them, unless executors run in UTC."""
    ntz_columns = [
        column.name for column in schema if column.dataType == TimestampNTZType()
    ]
    timezone_df = spark.range(1, numPartitions=1).selectExpr(
        "reflect('java.time.ZoneId', 'systemDefault')"
    )
    return (
        ntz_columns if ntz_columns and timezone_df.first()[0] not in _UTC_NAMES else []
    )


def _normalize_column_name(name: str) -> str:
    return name.lower().replace("_", "").replace("ñ", "ni")


def _overflow_safe_count_sql(column: str) -> str:
    """Build a portable non-null count as a BIGINT sum, since SQL Server's COUNT overflows at 2^31 rows."""
    return f"SUM(CAST(CASE WHEN {column} IS NULL THEN 0 ELSE 1 END AS BIGINT))"
