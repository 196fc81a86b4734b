from datetime import date, datetime

import pytest

from tests.building import (
    make_call,
    make_line,
    a_return,
    make_dimension_rows,
    write_file,
)
from tests.comparing import collect_sorted_rows
from tests.dbf_files import PRODUCT_FIELDS, SALES_FIELDS, write_dbf
from tillmart.cli import main
from tillmart.sinks import Table
from tillmart.streaming.calls import get_hourly_calls_table


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a CLI command against a temporary target and returns the target table."""

    def run_command(*args) -> Table:
        main([*map(str, args), "--target", str(tmp_path / "target")])
        return Table(spark, tmp_path / "target")

    return run_command


@pytest.fixture
def one_return(tables) -> str:
    lines = [make_line("1", "D", "P"), make_line("2", "D", "Q")]
    return tables(
        vista_documento=[a_return("D")],
        vista_documento_detalle=lines,
        dim_producto=make_dimension_rows("producto", "P"),
    )


def test_load_returns_applies_cli_options_and_clean_reruns_deduplicates(
    run, one_return
):
    run("load-returns", "--tables", one_return, "--as-of", "2024-08-02")
    run(
        "load-returns",
        "--tables",
        one_return,
        "--as-of",
        "2025-08-01",
        "--months",
        12,
        "--fill-blank",
    )
    assert collect_sorted_rows(
        run("clean-reruns").read(), "as_of", "devolucion_numero_documento"
    ) == [(date(2025, 8, 1), " ")]


def test_report_accepts_parameters_and_writes_to_target(run, one_return):
    table = run(
        "report",
        "top_returned_products_by_month",
        "--tables",
        one_return,
        "--set",
        "k=1",
    )
    assert collect_sorted_rows(table.read(), "cod_producto") == [("P",)]


def test_report_reads_dbf_files_and_show_prints_result(run, tmp_path, capsys):
    sales_path = write_dbf(tmp_path / "venta01.dbf", SALES_FIELDS, [("A", "2.5", "10")])
    products_path = write_dbf(
        tmp_path / "producto.dbf", PRODUCT_FIELDS, [("A", "Rice", "F")]
    )
    run(
        "report",
        "top_products_by_quantity",
        "--sales-dbf",
        sales_path,
        "--products-dbf",
        products_path,
    )
    main(["show", str(tmp_path / "target")])
    assert "|A - Rice|2.5" in capsys.readouterr().out


def test_ranking_report_reads_ingested_tables(run, tmp_path):
    sales_path = write_dbf(tmp_path / "venta01.dbf", SALES_FIELDS, [("A", "2.5", "10")])
    products_path = write_dbf(
        tmp_path / "producto.dbf", PRODUCT_FIELDS, [("A", "Rice", "F")]
    )
    for dataset, path in [("new-sales", sales_path), ("products", products_path)] * 2:
        main(
            [
                "ingest",
                dataset,
                str(path),
                "--target",
                f"{tmp_path}/in/{path.stem}.parquet",
            ]
        )
    table = run("report", "top_products_by_quantity", "--tables", tmp_path / "in")
    assert collect_sorted_rows(table.read(), "label", "caption") == [
        ("A - Rice", "2.5")
    ]


def test_reconciliation_reports_deleted_document_until_retracted(
    run, one_return, empty, tmp_path
):
    fact_path = f"{tmp_path}/warehouse/fact_devolucion"
    as_of_args = ["--as-of", "2024-08-31"]
    main(
        [
            "refresh",
            "--tables",
            one_return,
            "--target",
            f"{tmp_path}/warehouse",
            *as_of_args,
        ]
    )
    reconcile_args = [
        "report",
        "returns_fact_reconciliation",
        "--tables",
        empty,
        "--fact",
        fact_path,
    ]
    assert collect_sorted_rows(run(*reconcile_args, *as_of_args).read()) == [
        (20240801, 0, 0, 2, 22, 0, 0)
    ]
    assert (
        collect_sorted_rows(run(*reconcile_args, "--as-of", "2025-02-02").read()) == []
    )
    main(
        [
            "retract",
            "--tables",
            empty,
            "--target",
            fact_path,
            "--retractions",
            f"{tmp_path}/retractions",
        ]
    )
    assert collect_sorted_rows(run(*reconcile_args, *as_of_args).read()) == []


def test_score_uses_model_saved_by_fit(run, tables, tmp_path):
    calls = [make_call(day, f"2024-05-0{day} 10:00") for day in (1, 2, 3)]
    common_args = [
        "call-answer",
        "--tables",
        tables(fact_atencion_telefonica=calls),
        "--model",
        str(tmp_path / "model"),
    ]
    main(["fit", *common_args, "--before", "2024-05-02"])
    ((call_key, _, probability),) = collect_sorted_rows(
        run(
            "score", *common_args, "--start", "2024-05-02", "--end", "2024-05-03"
        ).read()
    )
    assert call_key == 2 and probability > 0.5


def test_stream_processes_available_inbox_files(spark, run, tmp_path):
    table_name = "fact_atencion_telefonica"
    write_file(
        tmp_path / "inbox" / table_name / "1.parquet",
        table_name,
        [make_call(1, "2024-05-01 10:59")],
    )
    run("stream", "hourly-calls", "--inbox", tmp_path / "inbox")
    assert collect_sorted_rows(
        get_hourly_calls_table(spark, tmp_path / "target").read()
    ) == [(datetime(2024, 5, 1, 10), 1, 1, 0)]


def test_unknown_report_exits_with_usage_error(run):
    with pytest.raises(SystemExit, match="2"):
        run("report", "no_such_report")
