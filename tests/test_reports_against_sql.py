"""Tests that compare reports with their reference SQL queries, where one exists."""

import pytest
from tillmart.plans.catalog import REPORTS

# Approximations, samples, models and jobs that assign new surrogate keys. Each is tested separately.
REPORTS_WITHOUT_SQL = {
    "account_segments",
    "call_answer_model",
    "dim_cliente_upsert",
    "dim_producto_inferred_members",
    "frequent_products_approx",
    "price_quantity_sample",
    "product_demand_forecast",
    "return_risk_model",
    "returning_accounts_approx",
    "sale_value_quantiles_approx",
}


@pytest.mark.parametrize("name", sorted(REPORTS_WITHOUT_SQL))
def test_reports_without_sql_return_no_rows_for_empty_input(spark, empty, name):
    assert REPORTS[name](spark, empty).collect() == []
