"""Output sinks. Every write is atomic."""

from tillmart.sinks.table import Table, Target, publish

__all__ = ["Table", "Target", "publish"]
