from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest
from pyspark.sql.functions import col, lit

from tests.building import make_df
from tillmart.functions import amounts, clock, codes, keys


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression for each input value of a column."""

    def evaluate_expression(column_ddl: str, expression, values: list) -> list:
        return (
            make_df(spark, column_ddl, *zip(values))
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate_expression


def test_identification_number_truncates_at_first_dash_and_trims_whitespace(evaluate):
    # Synthetic tax IDs, deliberately malformed.
    cases = {"900-1": "900", " 12 - 3": "12", "-9": "", "": "", "abc": "abc"}
    cases |= {"\t7\n-1": "7", "\xa08 8\u2003-1-2": "8 8", "\x1c 6\x1f-1": "6"}
    assert evaluate("x string", keys.identification_number("x"), [*cases, None]) == [
        *cases.values(),
        None,
    ]


def test_verbatim_keys_distinguish_null_from_empty_string(evaluate):
    join_keys = evaluate("x string", keys.verbatim("x"), [None, "", " ", "=", "a", "A"])
    assert None not in join_keys and len(set(join_keys)) == 6


def test_unknown_and_null_codes_map_to_default_label(evaluate):
    statuses = evaluate("estado int", codes.status_label(), [1, 5, 0, 6, None])
    assert statuses == ["Borrador", "Anulado"] + ["No procesado"] * 3
    assert (
        evaluate("forma_pago int", codes.payment_label(), [2, 3, None])
        == ["Credito"] + ["Sin forma pago"] * 2
    )
    stores = [f" {codes.FIRST_COMPANY_STORE.lower()}", "other", None]
    assert evaluate("cod_almacen string", codes.company_key(), stores) == [1, 2, 2]


def test_tax_class_depends_on_sign_of_rate(evaluate):
    classes = evaluate(
        "x decimal(18,4)", codes.tax_class(col("x")), [None, -1, 0, "0.0001"]
    )
    assert classes == ["Excluido", "Excluido", "Excento", "Gravado"]


def test_trailing_window_clamps_to_month_end_and_ends_on_whole_second(evaluate):
    timestamps = [
        "2024-02-28 23:59:59",
        "2024-02-29 00:00",
        "2024-08-31 23:59:59",
        "2024-08-31 23:59:59.5",
        None,
    ]
    in_window = clock.in_trailing_months(col("x"), date(2024, 8, 31), 6)
    assert evaluate("x timestamp_ntz", in_window, timestamps) == [
        False,
        True,
        True,
        False,
        None,
    ]


def test_time_functions_ignore_dst_gap_and_truncate_fractional_seconds(evaluate):
    timestamps = ["2024-03-10 02:30", "2024-01-02 03:04:05.9"]
    assert evaluate("x timestamp_ntz", clock.date_key("x"), timestamps) == [
        20240310,
        20240102,
    ]
    assert evaluate("x timestamp_ntz", clock.time_key("x"), timestamps) == [
        23000,
        30405,
    ]
    hours = evaluate("x timestamp_ntz", clock.hour_start(col("x")), timestamps)
    assert hours == [datetime(2024, 3, 10, 2), datetime(2024, 1, 2, 3)]


@pytest.mark.parametrize("count", [0, 1, 3, 10**12])
def test_multiply_money_preserves_eight_decimal_places(evaluate, count):
    values = [Decimal("0.00000001"), Decimal("-1234567.87654321")]
    multiples = evaluate(
        f"x {amounts.MONEY}",
        amounts.multiply_money(col("x"), lit(count).cast("long")),
        values,
    )
    assert multiples == [value * count for value in values]


def test_to_thousandths_is_exact_for_three_decimals_and_preserves_extra_precision(
    evaluate,
):
    scaled = evaluate(
        "x double",
        amounts.to_thousandths(col("x")),
        [1.005, 4.015, 0.0005, inf, nan, None],
    )
    assert scaled == [1005, 4015, 0.5, inf, None, None]
