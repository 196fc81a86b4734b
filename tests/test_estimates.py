"""Tests comparing approximate aggregates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.building import a_return
from tests.comparing import collect_sorted_rows, run_sql
from tillmart.plain_sql import load_sql
from tillmart.plans.documents.totals import returning_accounts_approx
from tillmart.plans.quality.keys import frequent_products_approx
from tillmart.plans.sales.prices import (
    price_quantity_sample,
    sale_value_quantiles_approx,
)


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root) -> str:
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue("awkward")
    )


def test_account_estimates_are_within_five_percent(spark, folder):
    _, exact_rows = run_sql(
        folder,
        f"""
        WITH r AS (
            SELECT CAST(date_trunc('month', fecha_documento) AS DATE) AS m, cod_cuenta
            FROM ({load_sql("return_headers")})
            WHERE m IS NOT NULL AND cod_cuenta IS NOT NULL
        )
        SELECT m, count(*), count(DISTINCT cod_cuenta),
            (SELECT count(DISTINCT cod_cuenta) FROM r earlier WHERE earlier.m BETWEEN r.m - INTERVAL 5 MONTH AND r.m)
        FROM r GROUP BY m ORDER BY m
        """,
    )
    for estimated, exact in zip(
        collect_sorted_rows(returning_accounts_approx(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05)


def test_account_with_empty_code_is_counted(spark, tables):
    estimates_df = returning_accounts_approx(
        spark, tables(vista_documento=[a_return("D", cod_cuenta="")])
    )
    assert collect_sorted_rows(
        estimates_df, "month_accounts", "six_month_accounts"
    ) == [(1, 1)]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    values_sql = "SELECT cod_produc, list(valorbase ORDER BY valorbase) FROM venta01"
    values_sql += " WHERE cod_produc IS NOT NULL AND isfinite(valorbase) GROUP BY 1"
    values_by_product = dict(run_sql(folder, values_sql)[1])
    result = collect_sorted_rows(sale_value_quantiles_approx(spark, folder))
    assert [(code, n) for code, n, *_ in result] == sorted(
        (code, len(values)) for code, values in values_by_product.items()
    )
    for code, n, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values_by_product[code], value) + 1
            max_rank = bisect_right(values_by_product[code], value)
            tolerance = 0.01 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def check_frequent_products(
    result: list[tuple], exact_counts: dict[str, int], total: int
) -> None:
    assert {code for code, n in exact_counts.items() if n >= 0.005 * total} <= {
        code for code, _, _ in result
    }
    for code, estimate, reported_total in result:
        assert (
            reported_total == total
            and exact_counts[code] >= 0.004 * total
            and abs(estimate - exact_counts[code]) <= 0.001 * total
        )


def test_finds_all_frequent_products(spark, folder):
    counts_sql = (
        "SELECT upper(trim(cod_producto, ' ')), count(*) FROM vista_documento_detalle"
    )
    exact_counts = dict(
        run_sql(folder, f"{counts_sql} WHERE cod_producto IS NOT NULL GROUP BY 1")[1]
    )
    check_frequent_products(
        collect_sorted_rows(frequent_products_approx(spark, folder)),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    code = when(bucket < 5, "JUST IN").when(bucket < 8, "OUT").when(bucket < 300, "HOT")
    code = code.otherwise(col("id").cast("string"))
    lines_df = spark.range(200_000, numPartitions=3).select(code.alias("cod_producto"))
    result = collect_sorted_rows(
        frequent_products_approx(spark, {"vista_documento_detalle": lines_df})
    )
    check_frequent_products(
        result, {"JUST IN": 1000, "OUT": 600, "HOT": 58_400}, 200_000
    )


def test_sample_is_drawn_without_replacement_and_matches_group_distribution(
    spark, folder
):
    pairs_sql = "SELECT grupo, cod_produc, venta1, cantidad FROM venta01 JOIN producto USING (cod_produc)"
    population = run_sql(
        folder, f"{pairs_sql} WHERE isfinite(venta1) AND isfinite(cantidad)"
    )[1]
    sample = collect_sorted_rows(
        price_quantity_sample(spark, folder),
        "grupo",
        "cod_produc",
        "venta1",
        "cantidad",
        "group_pairs",
    )

    group_sizes = Counter(group for group, *_ in population)
    assert Counter((row[0], row[4]) for row in sample) == {
        (group, n): min(n, 500) for group, n in group_sizes.items()
    }
    assert Counter(row[:4] for row in sample) <= Counter(population)
    for group in group_sizes:
        for column in (2, 3):
            sample_values, population_values = (
                sorted(row[column] for row in rows if row[0] == group)
                for rows in (sample, population)
            )
            cdf_diffs = (
                bisect_right(sample_values, x) / len(sample_values)
                - bisect_right(population_values, x) / len(population_values)
                for x in set(population_values)
            )
            assert max(map(abs, cdf_diffs)) <= 0.12


def test_sample_is_deterministic_for_given_seed(spark, supplied, request):
    baseline = collect_sorted_rows(
        price_quantity_sample(spark, supplied, size=20, seed=1)
    )
    assert (
        collect_sorted_rows(price_quantity_sample(spark, supplied, size=20, seed=2))
        != baseline
    )
    request.getfixturevalue("like_a_cluster")
    assert (
        collect_sorted_rows(price_quantity_sample(spark, supplied, size=20, seed=1))
        == baseline
    )
