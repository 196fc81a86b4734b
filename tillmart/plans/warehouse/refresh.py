"""Nightly warehouse refresh."""

from __future__ import annotations

import logging

from tillmart.plans.dimensions.upkeep import (
    dim_cliente_upsert,
    dim_producto_inferred_members,
)
from tillmart.plans.returns_fact.load import load_returns
from tillmart.plans.returns_fact.rules import LoadRules
from tillmart.plans.warehouse.store import DIMENSIONS, RETURNS, Warehouse
from tillmart.scratch import releasing_scratch
from tillmart.sources import Source

log = logging.getLogger(__name__)


@releasing_scratch()
def refresh_warehouse(
    source: Source, warehouse: Warehouse, rules: LoadRules | None = None
) -> dict[str, int]:
    """Update the client and product dimensions, then load the window's returns against them, overwriting by day.

    The dimensions in ``source`` are used only to seed an empty warehouse. Each stage commits before the next
    starts, so a failed run can simply be retried. Returns the number of new or changed rows per dimension and the
    number of rows loaded into the fact table.
    """
    spark = warehouse.spark
    tables = warehouse.over(source)
    warehouse.seed(source, *DIMENSIONS)
    clients = dim_cliente_upsert(spark, tables, warehouse.path_of("dim_cliente"))
    products = dim_producto_inferred_members(
        spark, tables, warehouse.path_of("dim_producto")
    )
    row_counts = {
        "dim_cliente": clients.filter("merge_action != 'unchanged'").count(),
        "dim_producto": products.count(),
        RETURNS: load_returns(tables, warehouse.returns(), rules, mode="replace-days")[
            "product"
        ],
    }
    log.info("Rows written: %s", row_counts)
    return row_counts
