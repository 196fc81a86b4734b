"""Tests for jobs that update multiple warehouse tables. Tax IDs and names are synthetic."""

import pytest

from tests.building import make_line, a_return, make_dimension_rows
from tests.comparing import collect_sorted_rows
from tillmart.plans.returns_fact.rules import CLOSED_PERIOD
from tillmart.plans.returns_fact.table import CLIENT_KEY, DOCUMENT_KEY
from tillmart.plans.warehouse.refresh import refresh_warehouse
from tillmart.plans.warehouse.store import Warehouse
from tillmart.sources import Tables


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path)


def raise_interrupted(*args) -> None:
    raise InterruptedError


def test_refresh_uses_updated_dimensions_and_is_idempotent(warehouse, tables):
    source = tables(
        vista_documento=[
            a_return("old", cod_cuenta="1"),
            a_return("new", cod_cuenta="2"),
        ],
        vista_documento_detalle=[
            make_line("1", "old", "P"),
            make_line("2", "new", "Q"),
        ],
        cuenta=[
            {"cod_cuenta": code, "numero_identificacion": f"{code}-0", "nombre": "Ana"}
            for code in "12"
        ],
        dim_cliente=make_dimension_rows("cliente", "1"),
        dim_producto=make_dimension_rows("producto", "P"),
    )
    snapshots = []
    for expected_counts in ([2, 1, 2], [0, 0, 2]):
        assert (
            list(refresh_warehouse(source, warehouse, CLOSED_PERIOD).values())
            == expected_counts
        )
        snapshots.append(
            collect_sorted_rows(
                warehouse.returns().read(),
                DOCUMENT_KEY,
                CLIENT_KEY,
                "devolucion_producto_clave",
            )
        )
    (_, *new_keys), old_row = snapshots[0]
    assert (
        snapshots[0] == snapshots[1] and old_row == ("old", 1, 1) and min(new_keys) > 1
    )


def test_dimension_failure_aborts_fact_load(warehouse, empty, tmp_path):
    source = Tables(warehouse.spark, empty).replacing(cuenta=tmp_path / "nowhere")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh_warehouse(source, warehouse, CLOSED_PERIOD)
    assert warehouse.returns().version == 0
