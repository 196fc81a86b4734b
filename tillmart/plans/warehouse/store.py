"""Warehouse tables stored under a single root directory."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tillmart.plans.dimensions.upkeep import get_or_create_dimension
from tillmart.plans.returns_fact.table import FactTable
from tillmart.scratch import scratch_path
from tillmart.sinks import Table, Target
from tillmart.sources import Source, StoredTable, Tables

DIMENSIONS = ("dim_empleado", "dim_cliente", "dim_producto")
CALLS = "fact_atencion_telefonica"
RETURNS = "fact_devolucion"


class Warehouse:
    """A set of tables, each in a subdirectory named after it. Every lookup opens the latest committed version."""

    def __init__(self, spark: SparkSession, path: Target | None = None) -> None:
        self.spark = spark
        self._folder = os.fspath(path or scratch_path(spark, "warehouse"))

    def path_of(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def table(self, name: str, **table_options) -> Table:
        return Table(self.spark, self.path_of(name), **table_options)

    def returns(self) -> FactTable:
        return FactTable(self.spark, self.path_of(RETURNS))

    def seed(self, source: Source, *names: str) -> None:
        """Initialize each named table from ``source`` if it doesn't exist yet."""
        for name in names:
            get_or_create_dimension(
                Tables(self.spark, source), name, self.path_of(name)
            )

    def over(self, source: Source) -> Tables:
        """Return the source tables, with the dimensions overridden by this warehouse's."""
        return Tables(self.spark, source).replacing(
            **{name: StoredTable(self.path_of(name)) for name in DIMENSIONS}
        )
