import struct
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.comparing import collect_sorted_rows
from tests.dbf_files import PRODUCT_FIELDS, SALES_FIELDS, write_dbf
from tillmart.errors import ConfigurationError
from tillmart.plans.sales.ingest import (
    SALES_FILE_SCHEMA,
    append_sales,
    ingest_products,
    ingest_sales,
    rank_products_from_files,
)
from tillmart.sinks import Table
from tillmart.sources.dbf import DbfError, to_arrow_uri, read_dbf

SALES = [
    ("001", "1.500", "10.25", "20240229"),
    ("002", "9", "9", "20240301"),
    (" 3 ",),
    ("", "-.5", "****", "00000000"),
]
EXPECTED_SALES = [
    ("", Decimal("-0.5"), None, None),
    (" 3", None, None, None),
    ("001", Decimal("1.5"), Decimal("10.25"), date(2024, 2, 29)),
]


@pytest.mark.parametrize("split_bytes", [10_000, 100])
def test_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    file = write_dbf(tmp_path / "venta01.dbf", SALES_FIELDS, SALES, deleted=(1,))
    sales_df = read_dbf(spark, file, SALES_FILE_SCHEMA, split_bytes=split_bytes)
    assert collect_sorted_rows(sales_df) == EXPECTED_SALES
    assert sales_df.rdd.getNumPartitions() == -(-file.stat().st_size // split_bytes)


def test_reads_directory_with_mixed_layouts_and_code_pages(spark, tmp_path):
    write_dbf(tmp_path / "in/a.dbf", SALES_FIELDS, [("Ñ€",)])
    reordered_fields = [
        "FECHA D 8",
        "OTHER C 3",
        "VALORBASE N 5 1",
        "CANTIDAD N 3",
        "COD_PRODUC C 2",
    ]
    write_dbf(
        tmp_path / "in/till 2/B.DBF",
        reordered_fields,
        [("", "x", "2,5", "7", "Ñ")],
        mark=0x02,
        encoding="cp850",
    )
    write_dbf(tmp_path / "in/all deleted.dbf", SALES_FIELDS, SALES[:1], deleted=(0,))
    write_dbf(tmp_path / "in/no records.dbf", SALES_FIELDS, [])
    (tmp_path / "in/a.cdx").touch()
    assert collect_sorted_rows(ingest_sales(spark, tmp_path / "in")) == [
        ("Ñ", 7, Decimal("2.5"), None),
        ("Ñ€", None, None, None),
    ]


def test_append_sales_ingests_each_file_once(spark, tmp_path):
    for day in ("monday", "tuesday", "monday"):
        write_dbf(tmp_path / day / "venta01.dbf", SALES_FIELDS, [(day[:3],)])
        sales_df = append_sales(spark, tmp_path / day, tmp_path / "sales")
    assert collect_sorted_rows(sales_df, "cod_produc") == [("mon",), ("tue",)]


def test_append_sales_ingests_new_records_once_and_defers_partial_record(
    spark, tmp_path
):
    def write_and_ingest(records: list[tuple], missing_bytes: int = 1) -> list[tuple]:
        file = write_dbf(
            tmp_path / "till 1%/venta01.dbf", SALES_FIELDS, records, deleted=(1,)
        )
        file.write_bytes(file.read_bytes()[:-missing_bytes])
        return collect_sorted_rows(
            append_sales(spark, file.parent, tmp_path / "sales"), "run_no", "cod_produc"
        )

    records = [("A",), ("gone",), ("A",), ("B",)]
    assert write_and_ingest(records[:1], missing_bytes=400) == []
    assert write_and_ingest(records[:2]) == [(2, "A")]
    assert write_and_ingest(records, missing_bytes=9) == [(2, "A"), (3, "A")]
    assert (
        write_and_ingest(records)
        == write_and_ingest(records)
        == [(2, "A"), (3, "A"), (4, "B")]
    )
    with pytest.raises(DbfError, match="venta01.dbf has shrunk"):
        write_and_ingest(records[:3])
    file = write_dbf(
        tmp_path / "till 1%/venta01.dbf",
        ["COD_PRODUC C 7", *SALES_FIELDS[1:]],
        records * 2,
    )
    with pytest.raises(DbfError, match="venta01.dbf has changed its layout"):
        append_sales(spark, file, tmp_path / "sales")


@pytest.mark.parametrize("tasks", [1, 4])
def test_small_files_are_packed_into_requested_partitions(spark, tmp_path, tasks):
    for i in range(20):
        write_dbf(tmp_path / f"{i}.dbf", SALES_FIELDS, SALES)
    sales_df = read_dbf(spark, tmp_path, SALES_FILE_SCHEMA, tasks=tasks)
    assert (sales_df.rdd.getNumPartitions(), sales_df.count()) == (tasks, 80)


def test_path_resolution_matches_spark(spark):
    # Dummy bucket; no connection is opened.
    assert to_arrow_uri(spark, "s3a://bucket/till 1") == "s3://bucket/till%201"
    assert to_arrow_uri(spark, "tills") == to_arrow_uri(
        spark, f"file:{Path.cwd()}/tills"
    )
    with pytest.raises(ConfigurationError, match="wasb"):
        to_arrow_uri(spark, "wasb://bucket/tills")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.mart.link./tills", Path.cwd().as_uri())
    original_default_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.defaultFS", "viewfs://mart")
    try:
        assert to_arrow_uri(spark, "/tills") == "viewfs://mart/tills"
    finally:
        hadoop_conf.set("fs.defaultFS", original_default_fs)


def test_text_field_longer_than_255_bytes_is_not_truncated(spark, tmp_path):
    file = write_dbf(
        tmp_path / "wide.dbf", ["TEXT C 300", "FLAG L 1"], [("ñ" * 300, "T")]
    )
    assert collect_sorted_rows(read_dbf(spark, file)) == [("ñ" * 300, True)]


def test_infers_schema_from_header_excluding_system_field(spark, tmp_path):
    fields = [
        "WHOLE I 4",
        "REAL B 8",
        "MONEY Y 8 4",
        "MOMENT T 8",
        "FLOATING F 9 2",
        "NOTE M 4",
        "_NullFlags 0 1",
    ]
    timestamp_bytes = struct.pack("<ii", 2_460_380, 9_000_500)
    records = [
        (
            struct.pack("<i", -7),
            struct.pack("<d", 0.1),
            struct.pack("<q", -12345),
            timestamp_bytes,
            "1.25",
        )
    ]
    records += [(bytes(4), bytes(8), bytes(8), bytes(8))]
    df = read_dbf(spark, write_dbf(tmp_path / "binary.dbf", fields, records))
    assert df.columns == ["whole", "real", "money", "moment", "floating"]
    assert collect_sorted_rows(df) == [
        (-7, 0.1, Decimal("-1.2345"), datetime(2024, 3, 10, 2, 30, 0, 500_000), 1.25),
        (0, 0, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("fields", "record", "kept_bytes", "complaint"),
    [
        (SALES_FIELDS, ("001",), -10, "is truncated"),
        (SALES_FIELDS, ("001",), 0, "is truncated"),
        (SALES_FIELDS[:2], ("001",), None, "lacks the field VALORBASE"),
        (["COD_PRODUC N 6", *SALES_FIELDS[1:]], ("1",), None, "holds COD_PRODUC as N"),
        (
            ["CANTIDAD N 9 5", *SALES_FIELDS[2:], "COD_PRODUC C 3"],
            ("1",),
            None,
            "holds CANTIDAD as N",
        ),
        (SALES_FIELDS, ("001", "1x"), None, "has an unreadable value in CANTIDAD"),
    ],
)
def test_invalid_file_is_named_in_error_and_nothing_is_committed(
    spark, tmp_path, fields, record, kept_bytes, complaint
):
    # The file corruption is synthetic.
    write_dbf(tmp_path / "in/good.dbf", SALES_FIELDS, SALES)
    invalid_file = write_dbf(tmp_path / "in/bad.dbf", fields, [record])
    invalid_file.write_bytes(invalid_file.read_bytes()[:kept_bytes])
    with pytest.raises(Exception, match=f"bad.dbf {complaint}"):
        ingest_sales(spark, tmp_path / "in", tmp_path / "sales")
    assert Table(spark, tmp_path / "sales").version == 0


def test_ingest_products_preserves_accents_and_null_flags_and_is_idempotent(
    spark, tmp_path
):
    flags = (
        dict.fromkeys("TtYy", True) | dict.fromkeys("FfNn", False) | dict.fromkeys("? ")
    )
    records = [(f"00{i}", " Café ñ ", flag, "5.00") for i, flag in enumerate(flags)]
    file = write_dbf(tmp_path / "producto.dbf", PRODUCT_FIELDS, records)
    expected = [
        (f"00{i}", " Café ñ", value, 5) for i, value in enumerate(flags.values())
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(ingest_products(spark, file, tmp_path / "products"))
            == expected
        )


def test_unknown_code_page_requires_explicit_encoding(spark, tmp_path):
    file = write_dbf(
        tmp_path / "mac.dbf", ["TEXT C 2"], [("é",)], mark=0x04, encoding="mac_roman"
    )
    schema = StructType.fromDDL("text string")
    with pytest.raises(Exception, match="unknown code page mark 0x04"):
        read_dbf(spark, file, schema).collect()
    assert collect_sorted_rows(read_dbf(spark, file, schema, encoding="mac_roman")) == [
        ("é",)
    ]


def test_rank_products_from_files_writes_one_table_per_ranking(spark, tmp_path):
    sales = [
        ("A", "2", "10"),
        ("A", "2", "20"),
        ("", "1", "90"),
        ("A", "50", "50"),
        ("FREE", "99", "99"),
        ("B",),
    ]
    products = [
        ("A", "Rice", "F"),
        ("", "Loose", "F"),
        ("FREE", "Bag", "T"),
        ("B", "", "N"),
    ]
    sales_file = write_dbf(tmp_path / "venta01.dbf", SALES_FIELDS, sales, deleted=(3,))
    product_file = write_dbf(tmp_path / "producto.dbf", PRODUCT_FIELDS, products)
    rankings_df = rank_products_from_files(
        spark, sales_file, product_file, target=tmp_path / "charts"
    )

    by_mean = [
        ("mean_value", 1, "", "Loose", 90),
        ("mean_value", 2, "A", "Rice", 15),
        ("mean_value", 3, "B", "", None),
    ]
    by_quantity = [
        ("quantity", 1, "A", "Rice", 4),
        ("quantity", 2, "", "Loose", 1),
        ("quantity", 3, "B", "", 0),
    ]
    assert collect_sorted_rows(rankings_df) == by_mean + by_quantity
    assert (
        collect_sorted_rows(Table(spark, tmp_path / "charts/quantity").read())
        == by_quantity
    )
    with pytest.raises(ValueError, match="median"):
        rank_products_from_files(
            spark, sales_file, product_file, ["quantity", "median"]
        )
