"""Tests for report business rules, using small inputs with explicit expected results."""

from datetime import date, datetime
from math import nan

from tests.building import make_call, make_line, a_return, make_invoice
from tests.comparing import collect_sorted_rows
from tillmart.functions.codes import ANSWERED, MISSED
from tillmart.plans.calls.service import calls_peak_concurrency, missed_call_recovery
from tillmart.plans.calls.yearly import calls_answered_vs_not
from tillmart.plans.documents.cases import duplicate_return_documents
from tillmart.plans.documents.invoices import return_invoice_match
from tillmart.plans.documents.totals import account_trailing_returns
from tillmart.plans.sales.rankings import (
    product_sales_summary,
    top_products_by_quantity,
)
from tillmart.plans.sales.trends import product_abc_classes
from tillmart.sinks import Table


def make_paid_products(*codes: str) -> list[dict]:
    return [
        {"cod_produc": code, "descripcio": "Rice", "esgratuito": False}
        for code in codes
    ]


def make_sales(*rows: tuple) -> list[dict]:
    return [
        {"cod_produc": code, "cantidad": amount, "valorbase": amount}
        for code, amount in rows
    ]


def test_ranking_ignores_floating_point_error_and_breaks_ties_by_lowest_code(
    spark, tables, tmp_path
):
    sales = make_sales(("f", 0.1), ("f", 0.2), *((code, 0.3) for code in "edcba"))
    top_products_by_quantity(
        spark, tables(venta01=sales, producto=make_paid_products(*"abcdef")), tmp_path
    )
    chart_rows = collect_sorted_rows(
        Table(spark, tmp_path).read(), "place", "label", "caption"
    )
    assert chart_rows == [
        (rank, f"{code} - Rice", "0.3") for rank, code in enumerate("abcde", 1)
    ]


def test_sales_summary_includes_only_paid_products_with_description(spark, tables):
    products = make_paid_products("twice", "twice", "blank") + [
        {"cod_produc": "free", "descripcio": "Bag", "esgratuito": True},
        {"cod_produc": "unflagged", "descripcio": "Bag"},
        {"cod_produc": "nameless", "esgratuito": False},
    ]
    sales = make_sales(
        ("twice", 2.0),
        ("twice", nan),
        ("blank", None),
        ("free", 1.0),
        ("unflagged", 1.0),
        ("nameless", 1.0),
    )
    summary_df = product_sales_summary(spark, tables(venta01=sales, producto=products))
    assert collect_sorted_rows(summary_df.drop("descripcio", "label")) == [
        ("blank", 1, 0, None),
        ("twice", 4, 4, 2),
    ]


def test_abc_classes_split_exactly_at_cumulative_share_thresholds(spark, tables):
    classes_df = product_abc_classes(
        spark,
        tables(venta01=make_sales(("a", 0.8), ("b", 0.15), ("c", 0.05), ("d", -1.0))),
    )
    assert collect_sorted_rows(classes_df, "place", "abc_class") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]


def test_call_series_are_aligned_by_year(spark, tables):
    year_statuses = [
        (2020, ANSWERED),
        (2021, ANSWERED),
        (2021, MISSED),
        (2022, MISSED),
        (2023, "Ocupada"),
    ]
    calls = [
        make_call(n, None, status, atencion_telefonica_fecha_clave=year)
        for n, (year, status) in enumerate(year_statuses)
    ]
    date_rows = [{"fecha_clave": year, "anio": year} for year in range(2020, 2024)]
    source_dir = tables(fact_atencion_telefonica=calls, dim_fecha=date_rows)
    assert collect_sorted_rows(calls_answered_vs_not(spark, source_dir)) == [
        (2020, 1, None),
        (2021, 1, 1),
        (2022, None, 1),
    ]


def test_recovery_is_strictly_after_missed_call_and_within_24_wall_clock_hours(
    spark, tables
):
    calls = [
        make_call(1, "2024-03-09 02:30", MISSED),
        make_call(2, "2024-03-09 02:30"),
        make_call(4, "2024-03-10 02:30"),
    ]
    calls += [
        make_call(3, "2024-03-10 02:30"),
        make_call(5, "2024-03-08 02:29:59.9", MISSED),
    ]
    recoveries_df = missed_call_recovery(spark, tables(fact_atencion_telefonica=calls))
    assert collect_sorted_rows(recoveries_df) == [(1, 3, 86400), (5, None, None)]


def test_peak_concurrency_counts_call_on_every_day_it_spans(spark, tables):
    calls = [
        make_call(1, "2024-01-01 23:00", duracion_seg=49 * 3600),
        make_call(2, "2024-01-01 22:00", espera_seg=3600),
    ]
    calls += [
        make_call(3, "2024-01-03 08:00", duracion_seg=1),
        make_call(4, "2024-01-09 08:00", duracion_seg=-1),
    ]
    assert collect_sorted_rows(
        calls_peak_concurrency(spark, tables(fact_atencion_telefonica=calls))
    ) == [
        (date(2024, 1, 1), 1, datetime(2024, 1, 1, 22)),
        (date(2024, 1, 2), 1, datetime(2024, 1, 2)),
        (date(2024, 1, 3), 2, datetime(2024, 1, 3, 8)),
    ]


def test_trailing_window_includes_end_of_february_through_august(spark, tables):
    days = [
        "2024-02-28",
        "2024-02-29",
        "2024-08-28",
        "2024-08-29",
        "2024-08-31",
        "2024-09-01",
    ]
    headers = [a_return(day, day, cod_cuenta="A") for day in days]
    trailing_df = account_trailing_returns(spark, tables(vista_documento=headers))
    assert [
        count
        for _, count in collect_sorted_rows(
            trailing_df, "return_day", "trailing_documents"
        )
    ] == [1, 2, 3, 3, 4, 4]


def test_return_matches_latest_purchase_as_of_return_time(spark, tables):
    invoice_dates = {
        "older": "2024-01-01",
        "latest": "2024-07-31 23:00",
        "later": "2024-08-01 10:00:01",
    }
    headers = [
        make_invoice(code, day, cod_cuenta="A") for code, day in invoice_dates.items()
    ]
    headers += [a_return("R", cod_cuenta="A")]
    lines = [
        make_line("returned", "R", " p"),
        make_line("never bought", "R", "Q"),
        make_line("0", "older"),
    ]
    lines += [
        make_line("1", "later"),
        make_line("3", "latest"),
        make_line("2", "latest", precio_bruto_unidad=7),
    ]
    matches_df = return_invoice_match(
        spark, tables(vista_documento=headers, vista_documento_detalle=lines)
    )
    assert collect_sorted_rows(matches_df) == [
        ("never bought", None, None, None),
        ("returned", "2", 1, 3),
    ]


def test_duplicate_returns_require_same_multiset_of_lines(spark, tables):
    items_by_document = {
        "original": [("P", 1), ("P", 1), (None, None)],
        "reordered": [(None, None), (" p", 1), ("P", 1)],
        "other repeats": [("P", 1), (None, None), (None, None)],
        "empty for null": [("P", 1), ("P", 1), ("", None)],
        "next day": [("P", 1), ("P", 1), (None, None)],
    }
    headers = [
        a_return(code, "2024-08-01", cod_cuenta="A") for code in items_by_document
    ]
    headers[-1]["fecha_documento"] = "2024-08-02"
    lines = [
        make_line(f"{code} {line_number}", code, product, cantidad=quantity)
        for code, items in items_by_document.items()
        for line_number, (product, quantity) in enumerate(items)
    ]
    source_dir = tables(
        vista_documento=headers, vista_documento_detalle=lines + lines[:1]
    )
    assert collect_sorted_rows(duplicate_return_documents(spark, source_dir)) == [
        ("reordered", "original", 2, 3)
    ]
