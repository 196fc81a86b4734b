"""Collapse duplicate rows into a single row with a count before joins, and expand them afterwards.

Adaptive query execution (AQE) detects skew by compressed size, so it misses exact duplicates, which compress very well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, least, lit, sequence

from tillmart.operators.skew import (
    find_hot_keys,
    is_broadcastable,
    get_shuffle_partitions,
)

_COUNT_COLUMN = "_copies"
_DUPLICATES_PER_CHUNK = 1000


class HotKeyDeduplicator:
    """Deduplicate rows with a hot ``key`` before any shuffle, and expose the result as ``collapsed``.

    ``key`` must not be null. If there are no hot keys (the common case), ``rows`` is passed through unchanged.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self._hot = {} if is_broadcastable(rows) else find_hot_keys(rows, key)
        self.collapsed = self._merged = rows
        if self._hot:
            is_hot = col(key).isin(list(self._hot))
            self._merged = (
                rows.filter(is_hot)
                .groupBy(*rows.columns)
                .agg(F.count("*").alias(_COUNT_COLUMN))
            )
            self.collapsed = self._merged.union(
                rows.filter(~is_hot).withColumn(_COUNT_COLUMN, lit(1))
            )

    def expand(self, rows: DataFrame) -> DataFrame:
        """Restore the duplicates in rows derived from ``collapsed``. Only rows with large counts are shuffled."""
        if not self._hot:
            return rows
        count = col(_COUNT_COLUMN)
        chunk_size = lit(_DUPLICATES_PER_CHUNK)
        if not self._merged.filter(count > chunk_size).isEmpty():
            chunks = rows.filter(count > chunk_size).withColumn(
                "_first", explode(sequence(lit(0), count - 1, chunk_size))
            )
            chunks = chunks.withColumn(
                _COUNT_COLUMN, least(chunk_size, count - col("_first"))
            ).drop("_first")
            rows = rows.filter(count <= chunk_size).union(
                chunks.repartition(get_shuffle_partitions(rows.sparkSession))
            )
        return rows.withColumn("_copy", explode(sequence(lit(1), count))).drop(
            _COUNT_COLUMN, "_copy"
        )


def count_with_duplicates(rows: DataFrame) -> Column:
    """Return a row count aggregate that includes the duplicates merged in ``HotKeyDeduplicator.collapsed``."""
    return (
        coalesce(F.sum(_COUNT_COLUMN), lit(0))
        if _COUNT_COLUMN in rows.columns
        else F.count("*")
    )
