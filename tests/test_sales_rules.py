"""Tests for point-of-sale report business rules, using small inputs with hand-calculated results."""

from datetime import date
from math import inf, log, nan, sqrt

from tests.comparing import assert_same_rows, collect_sorted_rows
from tillmart.plans.quality.till_codes import product_file_conflicts, unknown_till_codes
from tillmart.plans.sales.baskets import basket_product_pairs, frequent_product_sets
from tillmart.plans.sales.price_history import product_price_history
from tillmart.plans.sales.prices import (
    price_elasticity_fit,
    price_quantity_correlation,
    price_quantity_pairs,
    sale_price_outliers,
)
from tillmart.plans.sales.rankings import (
    sales_exclusion_audit,
    top_products_by_mean_value,
)
from tillmart.plans.sales.trends import product_monthly_growth


def make_sale(
    code: str | None, quantity: float | None = 1.0, value: float | None = 10.0, **more
) -> dict:
    return {"cod_produc": code, "cantidad": quantity, "valorbase": value} | more


def a_product(code: str | None, **more) -> dict:
    return {"cod_produc": code, "descripcio": "Rice", "esgratuito": False} | more


def make_ticket_sales(*baskets: str) -> list[dict]:
    return [
        make_sale(code, tiquete=ticket_id)
        for ticket_id, basket in enumerate(baskets)
        for code in basket
    ]


def test_mean_value_ranking_ignores_quantity_and_nan_and_sorts_nulls_last(
    spark, tables
):
    sales = [
        make_sale("b", 9.0, 0.0),
        make_sale("b", 1.0, 20.0),
        make_sale("b", value=nan),
        make_sale("a"),
        make_sale("d", value=-1.0),
    ]
    source_dir = tables(
        venta01=[*sales, make_sale("c", value=None)],
        producto=[a_product(code) for code in "abcd"],
    )
    ranking = collect_sorted_rows(
        top_products_by_mean_value(spark, source_dir).drop("descripcio")
    )
    assert ranking == [(1, "a", 10), (2, "b", 10), (3, "d", -1), (4, "c", None)]


def test_price_quantity_pairs_count_every_sale_and_product_record_match(spark, tables):
    products = [
        a_product("a", venta1=5.0),
        a_product("a", venta1=5.0, esgratuito=True),
        a_product("a", venta1=nan),
    ]
    sales = [
        make_sale("a", 0.0),
        make_sale("a", -0.0),
        make_sale("a", -1.0),
        make_sale("a", nan),
        make_sale("A"),
        make_sale(None),
    ]
    source_dir = tables(
        venta01=sales, producto=[*products, a_product(None, venta1=1.0)]
    )
    assert collect_sorted_rows(price_quantity_pairs(spark, source_dir)) == [
        (5, -1, 2),
        (5, 0, 4),
    ]


def test_correlation_ranks_ties_equally_and_is_null_for_constant_price(spark, tables):
    points = {"a": (1.0, 1.0), "b": (2.0, 1.0), "c": (6.0, 4.0), "d": (7.0, inf)}
    products = [
        a_product(code, venta1=price, grupo="G") for code, (price, _) in points.items()
    ]
    sales = [make_sale(code, quantity) for code, (_, quantity) in points.items()] + [
        make_sale("e", 1.0),
        make_sale("e", 2.0),
    ]
    result_df = price_quantity_correlation(
        spark, tables(venta01=sales, producto=[*products, a_product("e", venta1=1.0)])
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(None, 2, None, None), ("G", 3, 9 / sqrt(14 * 6), 1.5 / sqrt(2 * 1.5))],
    )


def test_price_outliers_require_five_sales_and_over_threefold_deviation_from_median(
    spark, tables
):
    sales = [
        make_sale("a", 2.0, 2 * price)
        for price in (1.0, 1.0, 2.0, 5.0, 7.0, 7.0, 18.0, 18.5)
    ]
    sales += [make_sale("few", value=value) for value in (1.0, 1.0, 1.0, 99.0, 0.0)]
    outliers_df = sale_price_outliers(spark, tables(venta01=sales))
    assert collect_sorted_rows(outliers_df, "unit_price", "median_price") == [
        (1, 6),
        (1, 6),
        (18.5, 6),
    ]


def test_elasticity_requires_ten_sales_and_price_variation(spark, tables):
    quantity_value_pairs = [(64 / price**2, 64 / price) for price in (1.0, 2.0)] * 5
    sales = [make_sale("a", *sale) for sale in quantity_value_pairs] + [
        make_sale("nine", *sale) for sale in quantity_value_pairs[1:]
    ]
    sales += [
        make_sale("steady", quantity, 5 * quantity) for quantity in (1.0, 2.0) * 5
    ]
    assert_same_rows(
        collect_sorted_rows(price_elasticity_fit(spark, tables(venta01=sales))),
        [("a", 10, -2.0, log(64), 1.0)],
    )


def test_exclusion_audit_assigns_first_matching_outcome_to_each_sale(spark, tables):
    products = [
        a_product("once"),
        a_product("once", esgratuito=True),
        a_product("twice"),
        a_product("twice"),
    ]
    products += [a_product("free", esgratuito=True), a_product("free", descripcio=None)]
    products += [a_product("bare", esgratuito=None)]
    sales = [make_sale(code) for code in (None, "unknown", "once", "twice", "free")] + [
        make_sale("bare", value=nan)
    ]
    assert collect_sorted_rows(
        sales_exclusion_audit(spark, tables(venta01=sales, producto=products))
    ) == [
        ("counted_once", 1, 1, 10),
        ("counted_repeatedly", 1, 1, 10),
        ("free", 1, 1, 10),
        ("incomplete_product", 1, 1, 0),
        ("no_code", 1, 0, 10),
        ("unknown_product", 1, 1, 10),
    ]


def test_monthly_growth_zero_fills_missing_months_and_is_null_for_zero_baseline(
    spark, tables
):
    quantity_by_date = {
        "2023-01-31": 1.9995,
        "2023-02-01": 3.0,
        "2024-01-01": 1.0,
        "2024-02-01": inf,
    }
    sales = [
        make_sale("a", quantity, fecha=day)
        for day, quantity in quantity_by_date.items()
    ]
    growth = [
        row[2:]
        for row in collect_sorted_rows(
            product_monthly_growth(spark, tables(venta01=sales))
        )
    ]
    assert growth == [
        (2, None, None),
        (3, 0.5, None),
        (0, -1, None),
        *[(0, None, None)] * 9,
        (1, None, -0.5),
    ]


def test_product_pairs_require_two_baskets_and_break_ties_by_lowest_code(spark, tables):
    sales = make_ticket_sales("abcc", "abcd", "a", "e") + [
        make_sale("d", 0.0, tiquete=0),
        make_sale("a", -1.0, tiquete=9),
    ]
    pairs = collect_sorted_rows(basket_product_pairs(spark, tables(venta01=sales), k=1))
    assert [row[:4] for row in pairs] == [
        ("a", 1, "b", 2),
        ("b", 1, "a", 2),
        ("c", 1, "a", 2),
    ]
    assert_same_rows(
        [row[4:] for row in pairs], [(2 / 3, 4 / 3), (1.0, 4 / 3), (1.0, 4 / 3)]
    )


def test_frequent_itemsets_require_five_baskets_and_minimum_support(spark, tables):
    source_dir = tables(
        venta01=make_ticket_sales(*["cba"] * 4, "abb", "a", "b", "c", "c", "d")
    )
    assert collect_sorted_rows(frequent_product_sets(spark, source_dir)) == [
        (["a", "b"], 2, 5, 0.5)
    ]
    assert (
        collect_sorted_rows(frequent_product_sets(spark, source_dir, one_basket_in=1))
        == []
    )


def test_price_history_compares_daily_lower_median_with_previous_sales_day(
    spark, tables
):
    prices_by_day = {
        1: [100.0, 500.0],
        2: [100.9],
        9: [101.8],
        10: [80.0, 80.0, 1.0, -5.0],
    }
    sales = [
        make_sale("a", value=value, fecha=f"2024-01-{day:02}")
        for day in prices_by_day
        for value in prices_by_day[day]
    ]
    history = collect_sorted_rows(
        product_price_history(spark, tables(venta01=[*sales, make_sale("a")]))
    )
    start_date = date(2024, 1, 1)
    change_date = date(2024, 1, 10)
    assert history == [
        ("a", start_date, change_date, 100, None, 3, 4),
        ("a", change_date, None, 80, 0.8, 1, 3),
    ]


def test_product_conflicts_use_null_safe_comparison(spark, tables):
    products = [
        *map(a_product, ["a", "b", "b", "c", None, None]),
        a_product("a", venta1=1.0, descripcio="Tea"),
    ]
    conflicts = collect_sorted_rows(
        product_file_conflicts(spark, tables(producto=products))
    )
    assert conflicts == [("a", 2, ["descripcio", "venta1"]), ("b", 2, [])]


def test_unknown_code_matching_ignores_padding_and_leading_zeros(spark, tables):
    sales = [
        make_sale(" 7"),
        make_sale(" 7", value=nan),
        make_sale("70", value=None),
        make_sale("007"),
        make_sale(None),
    ]
    unknown_codes = collect_sorted_rows(
        unknown_till_codes(
            spark, tables(venta01=sales, producto=[a_product("07"), a_product("007")])
        )
    )
    assert unknown_codes == [(" 7", 2, 10, 2, "007"), ("70", 1, 0, 0, None)]
