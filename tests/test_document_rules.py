"""Tests for the business rules of document reports, using small inputs with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.building import make_line, a_return, make_invoice, make_dimension_rows
from tests.comparing import collect_sorted_rows
from tillmart.errors import SchemaError
from tillmart.functions.codes import FIRST_COMPANY_STORE
from tillmart.plans.documents.cases import document_chain_roots
from tillmart.plans.documents.changes import (
    EARLIER,
    LATER,
    apply_changes,
    document_change_capture,
)
from tillmart.plans.documents.invoices import (
    invoice_return_cohorts,
    over_returned_products,
)
from tillmart.plans.documents.margins import product_margin_after_returns
from tillmart.plans.documents.taxes import returns_line_tax_rates, returns_vat_summary
from tillmart.plans.documents.totals import (
    employee_returns_scorecard,
    product_return_rate,
    returns_monthly_rollup,
    top_returned_products_by_month,
)
from tillmart.plans.quality.arrivals import returns_arrival_delay
from tillmart.plans.quality.keys import document_number_gaps, source_orphan_check
from tillmart.plans.quality.values import document_column_profile, line_price_check
from tillmart.sinks import Table
from tillmart.sources import Tables

JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)


@pytest.fixture
def documents(tables):
    def write_documents(
        headers: list[dict],
        lines: list[dict],
        rates: dict[str, list] | None = None,
        **extra_tables
    ) -> str:
        taxes = [
            {"cod_documento_detalle": line_id, "tarifa": rate}
            for line_id in rates or {}
            for rate in rates[line_id]
        ]
        return tables(
            vista_documento=headers,
            vista_documento_detalle=lines,
            documento_detalle_impuesto=taxes,
            **extra_tables
        )

    return write_documents


def test_vat_summary_groups_by_charged_rate_and_excludes_drafts(spark, documents):
    vat_by_line = {"none": 0, "eight": "0.8", "between": "0.4", "unrated": 1}
    lines = [
        make_line(line_id, "D", iva_unidad=amount)
        for line_id, amount in vat_by_line.items()
    ] * 2 + [make_line("draft", "draft")]
    rates = {
        "none": [0, "0.08"],
        "eight": [0, "0.08", "0.19"],
        "between": ["0.08", 0],
        "unrated": [-1, None],
    }
    data_dir = documents(
        [a_return("D", estado=3), a_return("draft", estado=1)], lines, rates
    )
    assert collect_sorted_rows(returns_vat_summary(spark, data_dir)) == [
        (2, AUGUST, "Excento", 0, False, 1, 10, Decimal("0.4")),
        (2, AUGUST, "Excento", 0, True, 1, 10, 0),
        (2, AUGUST, "Excluido", None, False, 1, 10, 1),
        (2, AUGUST, "Gravado", Decimal("0.08"), True, 1, 10, Decimal("0.8")),
    ]
    assert collect_sorted_rows(returns_vat_summary(spark, data_dir, statuses=[1])) == [
        (2, AUGUST, "Excluido", None, False, 1, 10, 1)
    ]


def test_line_tax_rates_are_deduplicated_and_all_tax_rows_are_counted(spark, documents):
    lines = [make_line("1", "D"), make_line("1", "D"), make_line("2", "D")]
    tax_rates_df = returns_line_tax_rates(
        spark, documents([a_return("D", None)], lines, {"1": [0, -1, 0, None]})
    )
    assert collect_sorted_rows(tax_rates_df) == [
        ("1", "D", 4, [-1, 0], "Excento", 11),
        ("2", "D", 0, [], "Excluido", 11),
    ]


def test_price_check_uses_one_cent_tolerance_and_closest_vat_rate(spark, documents):
    lines = [
        make_line(
            "cent",
            "D",
            precio_lista_unidad="10.01",
            descuento_unidad=0,
            iva_unidad=None,
        ),
        make_line(
            "more",
            "D",
            precio_lista_unidad="10.0101",
            descuento_unidad=0,
            iva_unidad=None,
        ),
        make_line("tie", "D"),
        make_line("unrated", "D"),
    ]
    assert collect_sorted_rows(
        line_price_check(
            spark, documents([], lines * 2, {"tie": ["0.15", "0.05"], "unrated": [-1]})
        )
    ) == [
        ("more", "gross", 10, Decimal("10.0101")),
        ("tie", "iva", 1, Decimal("0.5")),
        ("unrated", "iva", 1, 0),
    ]


def test_over_return_is_flagged_only_when_total_exceeds_invoiced_quantity(
    spark, documents
):
    headers = [
        make_invoice("I"),
        *(a_return(code, cod_documento_origen="I") for code in "RS"),
        a_return("loose"),
    ]
    document_products = [
        ("I", "A"),
        ("R", " a"),
        ("S", "A"),
        ("I", "B"),
        ("R", "B"),
        ("R", "C"),
        ("R", None),
        ("loose", "B"),
    ]
    lines = [make_line(str(i), *pair) for i, pair in enumerate(document_products)]
    over_returned = collect_sorted_rows(
        over_returned_products(spark, documents(headers, lines * 2))
    )
    assert over_returned == [("I", "A", 1, 2, 2), ("I", "C", 0, 1, 1)]


def test_cohorts_count_calendar_months_to_first_return_at_or_after_invoice(
    spark, documents
):
    return_timestamps = ["2024-07-31 09:59", "2024-08-01 00:00", "2024-09-01 00:00"]
    headers = [
        make_invoice("I", "2024-07-31 10:00"),
        make_invoice("kept"),
        make_invoice("undated", None),
    ]
    headers += [a_return(ts, ts, cod_documento_origen="I") for ts in return_timestamps]
    cohorts = collect_sorted_rows(invoice_return_cohorts(spark, documents(headers, [])))
    assert cohorts == [(JULY, 0, 2, 0, 0.0)] + [
        (JULY, months, 2, 1, 0.5) for months in range(1, 7)
    ]


def test_rollup_counts_distinct_documents_at_each_level(spark, documents):
    headers = [
        a_return("D", forma_pago=1),
        a_return("E"),
        a_return("lineless"),
        a_return("undated", None),
    ]
    lines = [
        *(make_line(line_id, "D") for line_id in "112"),
        make_line("3", "E", cantidad=None),
        make_line("4", "undated"),
    ]
    assert collect_sorted_rows(
        returns_monthly_rollup(spark, documents(headers, lines))
    ) == [
        (0, None, None, None, 2, 3, 20, 2),
        (1, 2, None, None, 2, 3, 20, 2),
        (2, 2, AUGUST, None, 2, 3, 20, 2),
        (3, 2, AUGUST, "Contado", 1, 2, 20, 2),
        (3, 2, AUGUST, "Sin forma pago", 1, 1, 0, 0),
    ]


def test_top_products_break_ties_by_code_and_use_name_from_lowest_key(spark, documents):
    lines = [
        make_line(str(i), "D", code)
        for i, code in enumerate(["z", "Z ", "b", "C", None, None, None])
    ]
    products = [
        row | {"producto_nombre": name}
        for row, name in zip(make_dimension_rows("producto", "z", "Z"), ["Tea", "Rice"])
    ]
    top_products_df = top_returned_products_by_month(
        spark, documents([a_return("D")], lines, dim_producto=products), k=2
    )
    assert collect_sorted_rows(top_products_df) == [
        (AUGUST, 1, "Z", "Tea", 2, 22),
        (AUGUST, 2, "B", None, 1, 11),
    ]


def test_return_rate_is_null_without_sales_and_counts_only_non_null_accounts(
    spark, documents
):
    headers = [
        make_invoice("I", cod_cuenta="buyer"),
        a_return("R", cod_cuenta="A"),
        a_return("S"),
    ]
    lines = [
        make_line("1", "I", cantidad=4),
        make_line("2", "R"),
        make_line("3", "S"),
        make_line("4", "S", "Q"),
    ]
    assert collect_sorted_rows(
        product_return_rate(spark, documents(headers, lines))
    ) == [("P", 4, 2, 0.5, 1), ("Q", 0, 1, None, 0)]


def test_return_without_lines_has_zero_value_and_tied_employees_share_rank(
    spark, documents
):
    employee_by_return = {"D": "A", "lineless": "A", "E": None, "F": "B"}
    headers = [
        a_return(code, cod_responsable=employee, estado=5 if code == "D" else None)
        for code, employee in employee_by_return.items()
    ]
    data_dir = documents(
        headers,
        [make_line("1", "D"), make_line("2", "E")],
        contacto=[{"cod_contacto": "A", "nombre": "Ana"}],
    )
    assert collect_sorted_rows(employee_returns_scorecard(spark, data_dir)) == [
        (None, None, 1, 0, 11, 11, 1),
        ("A", "Ana", 2, 0.5, 11, 5.5, 1),
        ("B", None, 1, 0, 0, 0, 3),
    ]


def test_margin_preserves_precision_and_excludes_null_cost_and_draft_lines(
    spark, documents
):
    headers = [
        make_invoice("I", estado=3),
        make_invoice("draft", estado=1),
        a_return("R", "2024-07-31", estado=3),
    ]
    lines = [
        make_line("1", "I", cantidad="3.0001", costo="4.0001"),
        make_line("2", "R", costo=4),
        make_line("3", "I"),
    ]
    lines += [make_line("4", "draft", costo=1), make_line("5", "R", "Q", costo=4)]
    sold, unsold = collect_sorted_rows(
        product_margin_after_returns(spark, documents(headers, lines * 2))
    )
    expected_amounts = (
        Decimal("30.001"),
        10,
        Decimal("8.00070001"),
        Decimal("12.00029999"),
    )
    assert sold == (
        JULY,
        "P",
        1,
        *expected_amounts,
        pytest.approx(12.00029999 / 20.001),
    )
    assert unsold == (JULY, "Q", 0, 0, 10, -4, -6, None)


def test_classifies_chains_as_complete_dangling_or_cycle(spark, documents):
    origins = {"a": None, "b": "a", "c": "A", "d": "d"}
    headers = [
        a_return(code, cod_documento_origen=origin) for code, origin in origins.items()
    ]
    assert collect_sorted_rows(document_chain_roots(spark, documents(headers, []))) == [
        ("a", "a", 0, "complete"),
        ("b", "a", 1, "complete"),
        ("c", "c", 0, "dangling"),
        ("d", None, None, "cycle"),
    ]


def test_gap_detection_ignores_leading_zeros_and_malformed_numbers(spark, documents):
    numbers = ["F-1", "F-001", "F-2", "F-6", "f-3", "F-4 ", "F-5-1", None]
    headers = [
        a_return(str(code), prefijo_numero=number)
        for code, number in enumerate(numbers)
    ]
    findings = collect_sorted_rows(document_number_gaps(spark, documents(headers, [])))
    assert findings == [("F", 1, 1, "repeat", 2), ("F", 3, 5, "gap", 0)]


def test_arrival_delay_counts_calendar_days_and_is_never_negative(spark, documents):
    arrival_timestamps = [
        "2024-07-30",
        "2024-08-01 23:59",
        "2024-08-02 00:00",
        "2024-08-11",
    ]
    headers = [a_return(ts, fecha_registro=ts) for ts in arrival_timestamps] + [
        a_return("undated", None)
    ]
    delays = collect_sorted_rows(returns_arrival_delay(spark, documents(headers, [])))
    assert delays == [(AUGUST, 0, 2, 0.5), (AUGUST, 1, 1, 0.75), (AUGUST, 10, 1, 1.0)]


def test_orphan_count_ignores_null_foreign_keys_and_duplicate_parents(spark, tables):
    sales = [{"cod_produc": code} for code in ("a", "A", "A", None)]
    result_df = source_orphan_check(
        spark, tables(venta01=sales, producto=sales[:1] * 2)
    )
    counts_by_relationship = {
        name: counts for name, *counts in collect_sorted_rows(result_df)
    }
    assert (
        counts_by_relationship.pop("sale_product") == [4, 1, 2, 1]
        and list(counts_by_relationship.values()) == [[0, 0, 0, 0]] * 5
    )


def test_column_profile_counts_spaces_as_blank_and_lengths_in_code_points(
    spark, documents
):
    headers = [
        a_return(str(i), observaciones=text)
        for i, text in enumerate(["", "  ", "\t", "😀😀😀", None])
    ]
    profile = {
        column: stats
        for _, column, *stats in collect_sorted_rows(
            document_column_profile(spark, documents(headers, []))
        )
    }
    assert profile["observaciones"] == [5, 1, 4, 2, 3] and profile["estado"] == [
        5,
        5,
        0,
        None,
        None,
    ]
    assert profile["cod_producto"] == [0, 0, 0, 0, None]


def test_cdc_detects_minimal_edits_and_reproduces_later_snapshot(
    spark, tables, tmp_path
):
    updated_row = a_return("edited", observaciones="", estado=2) | {
        "fecha_documento": "2024-08-01 10:00:00.000001"
    }
    earlier_snapshot = [
        a_return("same"),
        a_return("edited", estado=2),
        a_return("gone", estado=1),
    ]
    source = Tables(
        spark,
        tables(
            **{
                EARLIER: earlier_snapshot,
                LATER: [a_return("same"), updated_row, a_return("new")],
            }
        ),
    )
    assert collect_sorted_rows(document_change_capture(spark, source, tmp_path)) == [
        ("edited", "updated", ["fecha_documento", "observaciones"], 2, 2),
        ("gone", "deleted", [], 1, None),
        ("new", "inserted", [], None, None),
    ]
    assert collect_sorted_rows(
        apply_changes(source.read(EARLIER), Table(spark, tmp_path).read())
    ) == collect_sorted_rows(source.read(LATER))
    with pytest.raises(SchemaError, match="added"):
        document_change_capture(
            spark,
            source.replacing(**{LATER: source.read(LATER).withColumn("added", lit(1))}),
        )
