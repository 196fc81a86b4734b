"""Tests for loading the returns fact table and keeping it consistent across reruns, late data and failures."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.building import make_line, a_return, make_invoice, make_dimension_rows
from tests.comparing import collect_sorted_rows
from tillmart.errors import SchemaError
from tillmart.plans.returns_fact.audit import (
    returns_load_audit,
    returns_load_quarantine,
)
from tillmart.plans.returns_fact.rows import FactRowBuilder
from tillmart.plans.returns_fact.rules import LoadRules
from tillmart.plans.returns_fact.table import CLIENT_KEY, FactTable
from tillmart.plans.returns_fact.upkeep import (
    BackfillReport,
    backfill,
    compute_monthly_totals,
)
from tillmart.sinks import Table
from tillmart.sources import Tables

JULY = LoadRules(date(2024, 7, 31))
AUGUST = LoadRules(date(2024, 8, 31))


@pytest.fixture
def fact(spark, tmp_path) -> FactTable:
    return FactTable(spark, tmp_path)


@pytest.fixture
def source(tables):
    """Return a source table factory that gives each header one line with the same code and a known product."""

    def make_source(*headers: dict, **overrides: list[dict]) -> str:
        lines = [
            make_line(header["cod_documento"], header["cod_documento"])
            for header in headers
        ]
        rows_by_table = {
            "vista_documento_detalle": lines,
            "dim_producto": make_dimension_rows("producto", "P"),
        } | overrides
        return tables(vista_documento=list(headers), **rows_by_table)

    return make_source


def make_tax_rows(*line_codes: str) -> list[dict]:
    return [
        {"cod_documento_detalle": line_code, "tarifa": "0.19"}
        for line_code in line_codes
    ]


@pytest.fixture
def multiplying(source) -> str:
    """Create a source where one line fans out to two tax rows and three client rows, and one has an unknown product."""
    return source(
        a_return("D", cod_cuenta="A"),
        make_invoice("I"),
        vista_documento_detalle=[
            make_line("1", "D"),
            make_line("2", "D", "unknown"),
            make_line("3", "I"),
        ],
        documento_detalle_impuesto=make_tax_rows("1", "1"),
        cuenta=[{"cod_cuenta": "A", "numero_identificacion": " x1 -9"}],
        dim_cliente=make_dimension_rows("cliente", "X1", "x1", " X1 ", None),
    )


def test_append_load_rejects_schema_mismatch(spark, fact, source):
    df = FactRowBuilder(Tables(spark, source(a_return("D"))), AUGUST).build()
    for invalid_df in (
        df.drop(CLIENT_KEY),
        df.withColumn("extra", lit(1)),
        df.withColumn(CLIENT_KEY, lit("text")),
    ):
        with pytest.raises(SchemaError):
            fact.append_load(invalid_df, AUGUST.as_of)


def test_interrupted_backfill_resumes_after_completed_months(spark, source, tmp_path):
    source_dir = source(
        *map(a_return, "abcd", ["2021-01-31", "2023-05-01", "2030-12-01", None])
    )

    def interrupt_backfill(months):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        backfill(
            source_dir,
            FactTable(spark, tmp_path),
            passes=3,
            on_published=interrupt_backfill,
        )
    fact = FactTable(spark, tmp_path)
    committed_rows = collect_sorted_rows(fact.read())
    assert fact.partitions == {202101}

    assert backfill(source_dir, fact, passes=1) == BackfillReport(
        [202305, 203012], [202101], undated_returns=1
    )
    assert collect_sorted_rows(fact.read())[:1] == committed_rows
    assert collect_sorted_rows(compute_monthly_totals(fact)) == [
        (month, 2, 1, 1, 1, 11, 1) for month in (202101, 202305, 203012)
    ]
    assert backfill(source_dir, fact).loaded_months == []


def test_load_audit_appends_stage_counts_for_each_run(spark, multiplying, tmp_path):
    returns_load_audit(spark, multiplying, tmp_path, JULY)
    stage_counts = collect_sorted_rows(
        returns_load_audit(spark, multiplying, tmp_path, AUGUST)
    )
    assert stage_counts == [
        (1, "lines", 2, 0, 0),
        (2, "tax", 3, 1, 1),
        (3, "employee", 3, 3, 0),
        (4, "client", 9, 0, 6),
        (5, "product", 6, 3, 0),
    ]
    assert collect_sorted_rows(
        Table(spark, tmp_path).read().groupBy("as_of").count()
    ) == [(JULY.as_of, 5), (AUGUST.as_of, 5)]


def test_dropped_lines_are_quarantined_with_source_columns(
    spark, multiplying, tmp_path
):
    returns_load_quarantine(spark, multiplying, tmp_path)
    dropped_df = (
        Tables(spark, multiplying)
        .read("vista_documento_detalle")
        .filter("cod_producto = 'unknown'")
    )
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == collect_sorted_rows(
        dropped_df
    )
