"""Exact top-k inner-product search on a bit-sliced index.

Each index block stores one bitmap over its rows for each bit of each vector component. Scores for all rows are
also accumulated as bitmaps using AND, OR and XOR, and the top rows are selected by scanning the sum from its most
significant slice downward (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", 2001).

In the arrays below, the first axis indexes slices, least significant first, and the last axis indexes bitmap words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from tillmart.llm.tasks import ship_library
from tillmart.scratch import ScratchDirectory

_BLOCK_SCHEMA = (
    "block long, ids array<long>, lowest array<long>, width long, slices binary"
)
_HITS_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))
_MAX_COMPONENT = 2.0**62
# Queries are processed in chunks, sized so that one slice of their sums has about this many words.
_WORDS_PER_PASS = 1024
_TILES_PER_CORE = 4


def quantise_vectors(vectors_df: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if the ID or vector is null, or if any component is null, non-finite, or at least 2 ** 62 in
    magnitude after scaling. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = col("vec_id").isNotNull() & forall(
        scaled, lambda x: F.abs(x) < _MAX_COMPONENT
    )
    vector = transform(scaled, lambda x: floor(x))
    return vectors_df.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


@dataclass(frozen=True)
class BitSlicedIndex:
    """A bit-sliced vector index. ``blocks`` has one row per block and can be saved and loaded like any table."""

    blocks: DataFrame

    @classmethod
    def build(cls, vectors_df: DataFrame, block_rows: int = 8192) -> BitSlicedIndex:
        """Build an index from the output of ``quantise_vectors``, dropping duplicate rows."""
        ship_library()
        scratch = ScratchDirectory(vectors_df.sparkSession, "bit-sliced-index")
        distinct_df, row_count = scratch.keep_counting(
            vectors_df.select("vec_id", "vector").distinct()
        )
        partitioned_df = distinct_df.withColumn(
            "block", _hash_partition_id(max(math.ceil(row_count / block_rows), 1))
        )
        return cls(
            scratch.keep(
                partitioned_df.groupBy("block").applyInArrow(
                    _build_bit_sliced_block, _BLOCK_SCHEMA
                )
            )
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        *,
        skip_own: bool = True,
        tile_bytes: int = 16 << 20,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` matches per query.

        Queries come from ``quantise_vectors``. Ties are broken by ascending ``vec_id``, and ``skip_own`` excludes
        matches with the query's own ID. Shorter vectors are zero-padded, queries with the same ID share one ranking,
        and scores are clamped to the int64 range. If there are fewer than ``k`` candidates, all are returned. An
        empty index or query set produces an empty result.

        Each pair of an index shard (``shelf``) and a query batch is cogrouped into one tile, so neither side is
        broadcast. A tile holds up to about ``tile_bytes`` from each side and emits at most ``k`` rows per query.
        The tile size does not affect the results.
        """
        ship_library()
        queries_df = ScratchDirectory(queries_df.sparkSession, "queries").keep(
            queries_df.select("vec_id", "vector").distinct()
        )
        n_shards, n_batches = tile_grid(
            MatrixSize.of(self.blocks, length("slices") + 8 * size("ids")),
            MatrixSize.of(queries_df, 8 * size("vector") + 8),
            _TILES_PER_CORE * queries_df.sparkSession.sparkContext.defaultParallelism,
            tile_bytes,
        )
        sharded_df = self.blocks.withColumns(
            {
                "shelf": col("block") % n_shards,
                "batch": _explode_partition_ids(n_batches),
            }
        )
        batched_df = queries_df.withColumns(
            {
                "batch": _hash_partition_id(n_batches),
                "shelf": _explode_partition_ids(n_shards),
            }
        )
        tiles = sharded_df.groupBy("shelf", "batch").cogroup(
            batched_df.groupBy("shelf", "batch")
        )
        hits_df = tiles.applyInArrow(
            lambda shard, batch: _search_tile(shard, batch, k, skip_own),
            "query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


class MatrixSize(NamedTuple):
    """Size of the index or query set. An empty input counts as one row so that it still gets one partition."""

    n_rows: int
    n_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, row_bytes: Column) -> MatrixSize:
        return cls(
            *(total or 1 for total in rows.agg(count("*"), F.sum(row_bytes)).first())
        )

    def parts(self, target_partitions: float, max_bytes: int) -> int:
        return min(
            math.ceil(max(target_partitions, self.n_bytes / max_bytes)), self.n_rows
        )


def tile_grid(
    index_size: MatrixSize, query_size: MatrixSize, min_tiles: int, tile_bytes: int
) -> tuple[int, int]:
    """Return the number of index shards and query batches.

    The index is shuffled once per batch and the queries once per shard. For a given number of tiles, shuffle volume
    is minimised when each tile holds the same number of bytes from both sides.
    """
    optimal_shards = math.sqrt(min_tiles * index_size.n_bytes / query_size.n_bytes)
    n_shards = index_size.parts(min(optimal_shards, min_tiles), tile_bytes)
    return n_shards, query_size.parts(min_tiles / n_shards, tile_bytes)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray, min_columns: int = 1) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), min_columns)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _build_bit_sliced_block(rows: pa.Table) -> pa.Table:
    """Build a block sorted by ID, encoding each component as an offset from its minimum within the block."""
    rows = rows.sort_by("vec_id")
    matrix = _to_matrix(rows["vector"])
    min_values = matrix.min(axis=0)
    offsets = (matrix - min_values).T
    bit_width = max(int(offsets.max()).bit_length(), 1)
    slices = np.stack([_pack_bitmaps(offsets >> bit & 1) for bit in range(bit_width)])
    block = {
        "ids": rows["vec_id"].to_numpy(),
        "lowest": min_values,
        "width": bit_width,
        "slices": slices.tobytes(),
    }
    return pa.Table.from_pylist([{"block": rows["block"][0].as_py()} | block])


def _search_tile(shard: pa.Table, batch: pa.Table, k: int, skip_own: bool) -> pa.Table:
    if not len(shard) or not len(batch):
        return _HITS_SCHEMA.empty_table()
    n_dims = max(len(min_values) for min_values in shard["lowest"])
    query_ids = batch["vec_id"].to_numpy()
    weights = _to_matrix(batch["vector"], n_dims)
    top_hits = np.empty((len(_HITS_SCHEMA), 0), np.int64)
    for block_idx in range(len(shard)):
        top_hits = _top_k_per_query(
            np.hstack(
                [
                    top_hits,
                    _search_block(
                        shard.slice(block_idx, 1), query_ids, weights, k, skip_own
                    ),
                ]
            ),
            k,
        )
    return pa.table(list(top_hits), schema=_HITS_SCHEMA)


def _top_k_per_query(hits: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` hits per query. Each column of ``hits`` holds a query ID, vector ID and score."""
    query_ids, vec_ids, scores = hits
    # Use the bitwise complement to sort descending, since negating the minimum int64 overflows.
    hits = hits[:, np.lexsort((vec_ids, ~scores, query_ids))]
    return hits[:, np.arange(len(vec_ids)) - np.searchsorted(hits[0], hits[0]) < k]


def _search_block(
    block: pa.Table, query_ids: np.ndarray, weights: np.ndarray, k: int, skip_own: bool
) -> np.ndarray:
    vec_ids, min_values = (
        block[name][0].values.to_numpy() for name in ("ids", "lowest")
    )
    slices = np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(
        block["width"][0].as_py(), len(min_values), -1
    )
    weights = weights[:, : len(min_values)]

    # Negative weights use complemented slices. Like the offset encoding, this shifts a query's scores by a constant.
    terms = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)
    hits = []
    chunk_size = max(_WORDS_PER_PASS // slices.shape[-1], 1)
    for start in range(0, len(weights), chunk_size):
        chunk = slice(start, start + chunk_size)
        sums = _weighted_sum(terms, weights[chunk])
        query_idx, row_idx = _top_rows(
            sums, _pack_bitmaps((vec_ids != query_ids[chunk, None]) | (not skip_own)), k
        )
        bits = (
            sums[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
        ).astype(object)
        base_values = min_values.astype(object) + (weights[chunk] < 0) * (
            2 ** len(slices) - 1
        )
        scores = (
            sum(bit << position for position, bit in enumerate(bits))
            + (weights[chunk] * base_values).sum(axis=1)[query_idx]
        )
        hits.append(
            [
                query_ids[chunk][query_idx],
                vec_ids[row_idx],
                scores.clip(-(2**63), 2**63 - 1).astype(np.int64),
            ]
        )
    return np.hstack(hits)


def _weighted_sum(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute weighted sums by shift-and-add, summing the components selected by each weight bit in an adder tree."""
    n_dims = weights.shape[1]
    magnitudes = np.abs(weights)
    term_idx = np.arange(n_dims) + n_dims * (weights < 0)
    zero_idx = 2 * n_dims
    result_slices = []
    carry = np.zeros((1, len(weights), terms.shape[-1]), np.uint64)
    for bit in range(int(magnitudes.max()).bit_length()):
        has_bit = magnitudes >> bit & 1
        addends = terms[
            :,
            np.sort(np.where(has_bit, term_idx, zero_idx))[
                :, : max(has_bit.sum(axis=1).max(), 1)
            ].T,
        ]
        while half := addends.shape[1] // 2:
            if addends.shape[1] % 2:
                carry = _ripple_carry_add(carry, addends[:, -1])
            addends = _ripple_carry_add(addends[:, :half], addends[:, half : 2 * half])
        low_slice, *high_slices = _ripple_carry_add(carry, addends[:, 0])
        result_slices.append(low_slice)
        while len(high_slices) > 1 and not high_slices[-1].any():
            high_slices.pop()
        carry = np.stack(high_slices)
    return np.stack([*result_slices, *carry])


def _ripple_carry_add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays using a ripple-carry adder over whole bitmaps."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    carry[:] = 0
    for position, left_bits in enumerate(left):
        right_bits = right[position] if position < len(right) else 0
        partial_sum = left_bits ^ right_bits
        np.bitwise_xor(partial_sum, carry, out=total[position])
        carry &= partial_sum
        carry |= left_bits & right_bits
    return total


def _top_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of query and row indices for the top ``k`` rows per query."""

    def popcount(bitmaps: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)

    selected, candidates = np.zeros_like(eligible), eligible
    for bits in sums[::-1]:
        tentative = selected | candidates & bits
        exceeds_k = popcount(tentative) > k
        selected, candidates = np.where(
            exceeds_k, selected, tentative
        ), candidates & np.where(exceeds_k, bits, ~bits)
    # The remaining candidates are equal in every slice, so they tie. Take the first ones, which have the smallest IDs.
    selected_mask, tied_mask = (
        np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little")
        for bitmaps in (selected, candidates)
    )
    return np.nonzero(
        selected_mask
        | tied_mask
        & (tied_mask.cumsum(axis=1, dtype=np.int32) <= k - popcount(selected))
    )
