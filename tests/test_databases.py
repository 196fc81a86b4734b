"""Tests for JDBC reads and writes against embedded in-memory Derby databases."""

import uuid
from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DecimalType, StringType, StructType, TimestampNTZType

from tests.building import settings
from tests.comparing import collect_sorted_rows
from tillmart.cli import main
from tillmart.errors import ConfigurationError, SchemaError
from tillmart.plans.transfers.export import export_query, snapshot_calls
from tillmart.sinks import Table
from tillmart.sources import Database, Tables
from tillmart.sources import database as database_source
from tillmart.sources.schemas import SCHEMAS

DERBY_TYPES = {
    StringType(): "varchar(99)",
    TimestampNTZType(): "timestamp",
    DecimalType(38, 8): "decimal(31,8)",
}


class DerbyDatabase:
    """Wrapper around a configured database with helpers to create, populate and query tables."""

    def __init__(self, spark, name: str) -> None:
        self.spark = spark
        self.database = Database.named(spark, name)

    def run(self, *statements: str) -> None:
        with self.database.transaction(self.spark) as execute:
            for statement in statements:
                execute(statement)

    def create(self, table: str, schema: StructType, *extra_columns: str) -> None:
        to_db_name = self.database.table_name
        columns = [
            f"{to_db_name(c.name)} {DERBY_TYPES.get(c.dataType, c.dataType.simpleString())}"
            for c in schema
        ]
        self.run(
            f"CREATE TABLE {to_db_name(table)} ({', '.join([*extra_columns, *columns])})"
        )

    def select(self, statement: str) -> list[tuple]:
        return collect_sorted_rows(self.database.query(self.spark, statement))


@pytest.fixture
def configure(spark):
    with ExitStack() as stack:

        def configure_database(name: str, **overrides: str) -> DerbyDatabase:
            options = {
                "url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
                "connections": "4",
                **overrides,
            }
            prefix = f"spark.tillmart.database.{name}"
            stack.enter_context(
                settings(
                    spark, {f"{prefix}.{key}": value for key, value in options.items()}
                )
            )
            return DerbyDatabase(spark, name)

        yield configure_database


@pytest.fixture
def warehouse(configure) -> DerbyDatabase:
    return configure("warehouse")


def test_connection_is_loaded_from_config_and_repr_hides_password(spark):
    # Dummy server and credentials; no connection is opened.
    options = {
        "url": "jdbc:sqlserver://db.example;databaseName=mart",
        "user": "loader",
        "password": "made-up",
    }
    with settings(
        spark,
        {
            f"spark.tillmart.database.mart.{key}": value
            for key, value in options.items()
        },
    ):
        database = Database.named(spark, "mart")
    assert database == Database(options.pop("url"), options)
    assert "made-up" not in repr(database)
    with pytest.raises(ConfigurationError, match="spark.tillmart.database.mart.url"):
        Database.named(spark, "mart")


def test_embedded_database_warns_locally_and_is_rejected_on_cluster(
    configure, caplog, monkeypatch
):
    configure("local")
    assert "visible only to this job's own process" in caplog.text
    monkeypatch.setattr(database_source, "is_single_process", lambda spark: False)
    with pytest.raises(ConfigurationError, match="executors need a database server"):
        configure("local")


def test_read_only_archive_is_accepted_on_cluster(configure, caplog, monkeypatch):
    monkeypatch.setattr(database_source, "is_single_process", lambda spark: False)
    # Dummy path; the archive is never opened.
    url = "jdbc:derby:jar:(/shared/mart.zip)mart"
    assert configure("packed", url=url).database.url == url
    assert "visible only to this job's own process" not in caplog.text


def test_resolves_warehouse_column_names(spark, warehouse):
    warehouse.run(
        'CREATE TABLE DimFecha (FechaClave int, "Año" smallint)',
        "INSERT INTO DimFecha VALUES (1, 2024)",
    )
    tables = Tables(spark, warehouse.database)
    assert collect_sorted_rows(tables.read("dim_fecha", "fecha_clave", "anio")) == [
        (1, 2024)
    ]
    with pytest.raises(SchemaError, match="DimFecha lacks .* mes"):
        tables.read("dim_fecha")


def test_sparse_integer_keys_are_partitioned_evenly(spark, warehouse):
    keys = [-(2**62), *range(200), *range(10**15, 10**15 + 199), 2**63 - 1]
    warehouse.run(
        "CREATE TABLE t (k bigint)",
        *(f"INSERT INTO t VALUES ({key})" for key in [*keys, "NULL"]),
    )
    rows = collect_sorted_rows(
        warehouse.database.query(spark, "SELECT k FROM t;", "k").select(
            "k", spark_partition_id()
        )
    )
    assert [key for key, _ in rows] == [None, *keys]
    partition_sizes = Counter(partition_id for _, partition_id in rows)
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 110


def test_partitioning_by_arbitrary_string_keys_reads_each_row_once(spark, warehouse):
    keys = ["", " x", "40000000-0000-0000-0000-400000000000", "7F", "9E", "ffff", "ñ"]
    warehouse.run("CREATE TABLE t (k varchar(40))", "INSERT INTO t VALUES (NULL)")
    warehouse.run(*(f"INSERT INTO t VALUES ('{key}')" for key in keys))
    assert collect_sorted_rows(
        export_query(spark, "warehouse", "SELECT * FROM t", split_by="k")
    ) == list(zip([None, *keys]))


@pytest.mark.parametrize("pattern", ["{:06}", "F-{:04}"])
def test_sequential_string_keys_are_partitioned_evenly(spark, warehouse, pattern):
    codes = [pattern.format(number) for number in range(50, 450)]
    warehouse.run(
        "CREATE TABLE t (k varchar(40))",
        "INSERT INTO t VALUES " + ", ".join(f"('{c}')" for c in codes),
    )
    partitioned_df = warehouse.database.query(spark, "SELECT k FROM t ORDER BY k", "k")
    rows = collect_sorted_rows(partitioned_df.select("k", spark_partition_id()))
    assert [code for code, _ in rows] == codes and max(
        Counter(partition_id for _, partition_id in rows).values()
    ) < 110


@pytest.mark.parametrize(
    "with_clause, select, dropped",
    [
        ("", "SELECT a FROM t WITH (NOLOCK) ", "order by a;"),
        ("", "SELECT TOP 5 a FROM t ORDER BY a", ""),
        ("", "SELECT a FROM t ORDER BY a OFFSET 2 ROWS", ""),
        (
            "",
            "SELECT [order], 'order by', rank() OVER (ORDER BY a) FROM t -- order by",
            "",
        ),
        (
            ";with a (x) AS (SELECT ')'), /* select */ b AS (SELECT TOP 1 x FROM a) ",
            "SELECT * FROM b ",
            "ORDER BY x",
        ),
    ],
)
def test_splits_statement_into_cte_and_subquery(with_clause, select, dropped):
    assert database_source.split_cte_and_select(with_clause + select + dropped) == (
        with_clause,
        select,
    )


def test_cte_is_prepended_to_outer_query(spark, warehouse):
    # Derby doesn't support CTEs, so its syntax error reveals the position of the WITH keyword.
    with pytest.raises(Exception, match='Encountered "WITH" at line 1, column 1\\.'):
        warehouse.select("WITH one AS (SELECT 1 AS k) SELECT k FROM one")


def test_failed_query_raises_and_preserves_previous_export(spark, warehouse, tmp_path):
    warehouse.run("CREATE TABLE t (k int)", "INSERT INTO t VALUES (1)")
    main(["export", "warehouse", "SELECT k FROM t", "--target", str(tmp_path)])
    with pytest.raises(Exception, match="ABSENT"):
        export_query(spark, "warehouse", "SELECT k FROM absent", tmp_path)
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [(1,)]


def test_snapshot_fetches_only_keys_above_high_watermark(spark, warehouse, tmp_path):
    warehouse.create(
        "fact_atencion_telefonica", SCHEMAS["fact_atencion_telefonica"][:3]
    )
    assert collect_sorted_rows(snapshot_calls(spark, tmp_path)) == []
    warehouse.run(
        "INSERT INTO FactAtencionTelefonica VALUES (-1, 7, ' Buzón '), (0, NULL, NULL)"
    )
    snapshot_calls(spark, tmp_path)
    warehouse.run("DELETE FROM FactAtencionTelefonica")
    warehouse.run(
        "INSERT INTO FactAtencionTelefonica VALUES (0, 1, 'changed'), (9000, 8, '')"
    )
    for _ in range(2):
        assert collect_sorted_rows(snapshot_calls(spark, tmp_path)) == [
            (-1, 7, " Buzón "),
            (0, None, None),
            (9000, 8, ""),
        ]
    assert Table(spark, tmp_path).version == 2


@pytest.fixture
def target(warehouse) -> DerbyDatabase:
    warehouse.run(
        "CREATE TABLE Target (Id int GENERATED ALWAYS AS IDENTITY, Amount double, N int CHECK (N < 100))"
    )
    yield warehouse
    assert warehouse.select(
        "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
    ) == [("TARGET",)]
