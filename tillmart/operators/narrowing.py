"""Prefilter a large table by join key before it is shuffled."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillmart.operators.joins import join_aggregated
from tillmart.operators.skew import is_larger, is_broadcastable
from tillmart.scratch import ScratchDirectory, materialize

# Maximum size of a Bloom filter's bit array, in bytes. Broadcasting it as a table takes about twice as much memory.
FILTER_BYTES_CONF = "spark.tillmart.keyFilterBytes"

# Each key sets one bit in each word of one block. At 16 bits per key, the false positive rate is about 0.4%.
_WORDS_PER_BLOCK = 4
_BITS_PER_KEY, _FEWEST_BITS_PER_KEY = 16, 3
_MAX_BUCKETS = 65_536


def prefilter_by_keys(
    rows: DataFrame, key: str, get_keys_df: Callable[[], DataFrame]
) -> DataFrame:
    """Return rows whose ``key`` is in ``get_keys_df()``. False positives are possible, so an exact join must follow.

    Scans ``rows`` once and materializes the candidates in the scratch directory. Returns ``rows`` unchanged if it is
    small enough to broadcast, or if there are too many keys for ``split_by_bloom_filter``.
    """
    if is_broadcastable(rows):
        return rows
    candidates, _ = split_by_bloom_filter(rows, key, get_keys_df())
    return rows if candidates is rows else materialize(candidates, "narrowed")


def split_by_bloom_filter(
    rows: DataFrame, key: str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches for ``keys_df``.

    Uses a size-capped Bloom filter on ``key``. If there are too many keys for it to be selective, all rows are
    returned as possible matches.
    """
    # Equal values only have the same hash if they have the same data type.
    keys = keys_df.select(col(key).cast(rows.schema[key].dataType.simpleString()))
    num_keys = keys.count()
    max_bits = 8 * int(rows.sparkSession.conf.get(FILTER_BYTES_CONF, str(64 << 20)))
    if num_keys * _FEWEST_BITS_PER_KEY > max_bits:
        return rows, rows.limit(0)

    num_blocks = min(num_keys * _BITS_PER_KEY, max_bits) // (64 * _WORDS_PER_BLOCK) or 1
    block_id = _hash_bucket(key, num_blocks)
    one = lit(1).cast("long")
    # Shift amounts are taken modulo 64, so each word uses a different six bits of the hash.
    shifts = (shiftright(F.hash(key), 6 * i) for i in range(_WORDS_PER_BLOCK))
    masks = {
        f"_word{i}": call_function("shiftleft", one, shift)
        for i, shift in enumerate(shifts)
    }
    bloom = keys.groupBy(block_id.alias("_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in masks.items())
    )
    conditions = [
        block_id == col("_block"),
        *(col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()),
    ]
    return rows.join(broadcast(bloom), conditions, "left_semi"), rows.join(
        broadcast(bloom), conditions, "left_anti"
    )


class BucketedTable:
    """A copy of a table stored in hash buckets of about ``rows_per_bucket`` rows, for repeated selective lookups."""

    def __init__(self, rows: DataFrame, key: str, rows_per_bucket: int) -> None:
        self._key = key
        self._count = min(
            max(math.ceil(rows.count() / rows_per_bucket), 1), _MAX_BUCKETS
        )
        bucketed = rows.withColumn("_bucket", _hash_bucket(key, self._count))
        path = ScratchDirectory(rows.sparkSession, "buckets").new_path()
        bucketed.hint("rebalance", "_bucket").write.parquet(path, partitionBy="_bucket")
        self._stored = rows.sparkSession.read.schema(bucketed.schema).parquet(path)

    def is_smaller_than(self, other: DataFrame) -> bool:
        return is_larger(other, self._stored)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return rows whose key is in ``keys_df``. False positives are possible, so an exact join must follow.

        Pruning buckets and then filtering by key takes two passes over ``keys_df``. That costs more than it saves if
        the table is smaller than ``keys_df``, so in that case the whole table is returned and ``keys_df`` isn't read.
        """
        if self.is_smaller_than(keys_df):
            return self._stored.drop("_bucket")

        candidates = self._stored
        keys = keys_df.select(self._key)
        if self._count > 1:
            matching_buckets = (
                keys.select(_hash_bucket(self._key, self._count)).distinct().collect()
            )
            candidates = candidates.filter(
                col("_bucket").isin([bucket for (bucket,) in matching_buckets])
            )
        return join_aggregated(
            candidates.drop("_bucket"), keys.distinct(), self._key, "left_semi"
        )


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets))
