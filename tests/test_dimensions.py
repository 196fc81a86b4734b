import logging

import pytest
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tillmart.plain_sql import load_sql
from tillmart.plans.dimensions.upkeep import (
    dim_cliente_upsert,
    dim_producto_inferred_members,
)
from tillmart.sinks import Table
from tillmart.sources import Tables


@pytest.mark.parametrize("data", ["supplied", "awkward"])
def test_client_upsert_preserves_surrogate_keys_and_is_idempotent(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    merged_df = dim_cliente_upsert(spark, data_dir, tmp_path)
    assert_matches_sql(
        merged_df.drop("cliente_clave"), data_dir, load_sql("client_changes")
    )

    key_pairs = collect_sorted_rows(merged_df, "cliente_clave", "previous_clave")
    existing_keys = [key for key, previous in key_pairs if previous == key]
    new_keys = {key for key, previous in key_pairs if previous is None}
    assert len(existing_keys) + len(new_keys) == len(key_pairs) and min(new_keys) > max(
        existing_keys
    )

    stored_rows = collect_sorted_rows(Table(spark, tmp_path).read())
    assert set(
        collect_sorted_rows(
            dim_cliente_upsert(spark, data_dir, tmp_path), "merge_action"
        )
    ) == {("unchanged",)}
    assert collect_sorted_rows(Table(spark, tmp_path).read()) == stored_rows


def test_logs_accounts_without_valid_business_key(spark, tables, caplog):
    accounts = [
        {"cod_cuenta": str(i), "numero_identificacion": raw_id}
        for i, raw_id in enumerate([None, " -1", "7-1"])
    ]
    with caplog.at_level(logging.INFO, "tillmart"):
        assert collect_sorted_rows(
            dim_cliente_upsert(spark, tables(cuenta=accounts)), "cliente_clave_alterna"
        ) == [("7",)]
    assert "2 accounts have no usable identification" in caplog.text


@pytest.mark.parametrize("data", ["supplied", "awkward"])
def test_inferred_products_are_inserted_once_with_keys_above_existing_max(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    inserted_df = dim_producto_inferred_members(spark, data_dir, tmp_path)
    assert_matches_sql(
        inserted_df.drop("producto_clave"), data_dir, load_sql("missing_products")
    )
    assert dim_producto_inferred_members(spark, data_dir, tmp_path).isEmpty()

    new_rows = [
        (key, code, None)
        for key, code in collect_sorted_rows(
            inserted_df, "producto_clave", "producto_clave_alterna"
        )
    ]
    assert len({key for key, _, _ in new_rows}) == len(new_rows) > 0
    assert (
        collect_sorted_rows(Table(spark, tmp_path).read())
        == collect_sorted_rows(Tables(spark, data_dir).read("dim_producto")) + new_rows
    )
