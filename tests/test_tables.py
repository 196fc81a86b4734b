"""Tests for reading source tables and publishing to Parquet tables."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tillmart.errors import ConcurrentWriteError, ConfigurationError, SchemaError
from tillmart.scratch import (
    ScratchDirectory,
    materialize,
    releasing_scratch,
    temporary_scratch,
)
from tillmart.session import JOIN_DEFAULTS
from tillmart.sinks import Table, publish
from tillmart.sources import CatalogSchema, Tables


def test_missing_parquet_column_raises_schema_error(spark, tables):
    file = Path(tables(cuenta=[{"cod_cuenta": "A"}]), "cuenta.parquet")
    pq.write_table(pq.read_table(file).drop(["telefono"]), file)
    assert collect_sorted_rows(
        Tables(spark, file.parent).read("cuenta", "cod_cuenta")
    ) == [("A",)]
    with pytest.raises(SchemaError, match="cuenta.parquet lacks .* telefono"):
        Tables(spark, file.parent).read("cuenta")


def test_parquet_partition_column_is_not_reported_missing(spark, tmp_path):
    dates_df = make_df(spark, "fecha_clave long, anio int", (1, 2024))
    dates_df.write.parquet(f"{tmp_path}/dim_fecha.parquet", partitionBy="anio")
    assert collect_sorted_rows(
        Tables(spark, tmp_path).read("dim_fecha", "fecha_clave", "anio")
    ) == [(1, 2024)]


def test_dataframe_and_catalog_sources_are_cast_to_declared_schema(spark):
    dates_df = make_df(spark, "ANIO string, fecha_clave int, extra int", ("2024", 1, 0))
    dates_df.createOrReplaceGlobalTempView("dim_fecha")
    for source in ({"dim_fecha": dates_df}, CatalogSchema("global_temp")):
        df = Tables(spark, source).read("dim_fecha", "fecha_clave", "anio")
        assert df.dtypes == [
            ("fecha_clave", "bigint"),
            ("anio", "int"),
        ] and collect_sorted_rows(df) == [(1, 2024)]


def test_missing_source_error_includes_table_name(spark):
    with pytest.raises(ConfigurationError, match="venta01"):
        Tables(spark, {}).read("venta01")


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in file
        for file in materialize(spark.range(3), "lasting").inputFiles()
    )
    existing_paths = set(checkpoint_dir.iterdir())
    with temporary_scratch(spark, "brief") as scratch:
        scratch.keep(spark.range(3))
        assert set(checkpoint_dir.iterdir()) > existing_paths
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_job_cleans_up_intermediates_and_preserves_result(spark):
    with releasing_scratch():
        result_df = publish(materialize(spark.range(3), "fleeting"), None, "numbers")
    assert result_df.count() == 3 and not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("*fleeting*")
    )


def test_read_and_write_leave_session_conf_unchanged(spark, empty):
    session = spark.newSession()
    publish(
        materialize(Tables(session, empty).read("cuenta"), "accounts"), None, "accounts"
    )
    assert [session.conf.get(name, None) for name in JOIN_DEFAULTS] == [None] * len(
        JOIN_DEFAULTS
    )


def test_published_table_exposes_current_version_and_fails_raw_parquet_reads(
    spark, tmp_path
):
    for year in (2023, 2024):
        publish(
            make_df(spark, "anio short", (year,)),
            tmp_path / "dim_fecha.parquet",
            "days",
        )
    assert collect_sorted_rows(Tables(spark, tmp_path).read("dim_fecha", "anio")) == [
        (2024,)
    ]
    for recursive in (False, True):
        with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
            spark.read.parquet(
                f"{tmp_path}/dim_fecha.parquet", recursiveFileLookup=recursive
            )


def test_scratch_directory_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        ScratchDirectory(cluster_session, "anything")


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, tmp_path):
    Table(spark, tmp_path).append(make_df(spark, "a int, b string", (1, "x")))
    Table(spark, tmp_path).append(make_df(spark, "b string, a int", ("y", 2)))
    for schema in ("a int", "a long, b string", "a int, b string, c int"):
        with pytest.raises(SchemaError):
            Table(spark, tmp_path).append(make_df(spark, schema))
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [(1, "x"), (2, "y")]


def test_overwrite_preserves_previous_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    previous_df = publish(spark.range(2), tmp_path, "numbers")
    assert collect_sorted_rows(publish(spark.range(5, 6), tmp_path, "numbers")) == [
        (5,)
    ]
    assert (
        collect_sorted_rows(previous_df) == [(0,), (1,)]
        and (tmp_path / "notes.txt").exists()
    )
    (unused_dir,) = Table(spark, tmp_path).unused_folders()
    assert all(unused_dir in file for file in previous_df.inputFiles())


def test_failed_write_rolls_back_and_leaves_no_orphan_files(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(spark.range(1), loads=["first"])
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), table.change(
        loads=["second"]
    ) as transaction:
        transaction.retire_all()
        transaction.add(spark.range(10, 20))
        transaction.add(spark.range(1, numPartitions=1).selectExpr("1 DIV id AS id"))
    for reader in (table, Table(spark, tmp_path)):
        assert (
            collect_sorted_rows(reader.read()),
            reader.loads,
            reader.unused_folders(),
        ) == ([(0,)], {"first"}, [])


def test_stale_writer_raises_concurrent_write_error(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    stale_writer = Table(spark, tmp_path)
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(spark.range(7, 8))
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [(0,)]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by="part")
    table.append(
        make_df(spark, "part int, value string", (1, "old"), (2, "old"), (11, "old"))
    )
    unchanged_dirs = [
        folder for folder in table.folders() if folder.endswith("part=11")
    ]
    table.replace_partitions(
        [1, 2], make_df(spark, "part int, value string", (1, "new"))
    )
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == [
        (1, "new"),
        (11, "old"),
    ]
    assert table.partitions == {1, 11} and set(unchanged_dirs) < set(table.folders())
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "part=1",
        "part=2",
    ]
    assert collect_sorted_rows(table.read_partitions([1, 5])) == [(1, "new")]


def test_identity_values_exceed_previous_max_and_are_preserved_by_compaction(
    spark, tmp_path
):
    Table(spark, tmp_path, identity="key").append(
        make_df(spark, "key long, id long", (500, -1))
    )
    for _ in range(2):
        previous_max = Table(spark, tmp_path).read().agg(F.max("key")).first()[0]
        with Table(spark, tmp_path).change() as transaction:
            transaction.add(spark.range(20, numPartitions=4))
        keys = {key for (key,) in collect_sorted_rows(transaction.added(), "key")}
        assert (
            len(keys) == 20
            and previous_max < min(keys) < max(keys) <= previous_max + 25
        )

    table = Table(spark, tmp_path)
    rows = collect_sorted_rows(table.read())
    table.compact()
    assert (
        collect_sorted_rows(table.read()) == rows
        and len(table.read().inputFiles()) == 1
    )


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    schema, expected = "key string, value int", {}
    for batch_id, keys in enumerate([["a", "b", None], ["a"], ["c", None], ["b"]]):
        table = Table(spark, tmp_path, keys=["key"])
        table.upsert(
            make_df(spark, schema, *((key, batch_id) for key in keys)), most_layers=3
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert sorted(
            collect_sorted_rows(Table(spark, tmp_path).read()), key=str
        ) == sorted(expected.items(), key=str)
    assert len(Table(spark, tmp_path).folders()) == 2
