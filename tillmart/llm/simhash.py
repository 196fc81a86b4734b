"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

For a radius ``r``, each bit position is assigned a non-zero vector of ``r + 1`` bits. Each non-zero vector ``v``
defines a hash table whose mask selects the positions that have an odd dot product with ``v``. The vectors of up to
``r`` differing bits can't span the space, so some ``v`` is orthogonal to all of them and its mask excludes every
differing bit. No pair within the radius is missed (Pagh, "Locality-sensitive hashing without false negatives", 2016).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillmart.llm.tasks import BLOCK_BYTES, apply_text_udf
from tillmart.operators.graphs import connected_components
from tillmart.operators.joins import join_aggregated
from tillmart.operators.narrowing import split_by_bloom_filter
from tillmart.scratch import ScratchDirectory

_SEED = 42
_SAMPLED_PER_BLOCK = 32
_WHITE_SPACE = re.compile(rb"\s|\Z")
_TILE_KEY = ["table", "bucket", "tile"]


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    Documents are linked if their fingerprints are within Hamming distance ``radius``, and groups are the connected
    components. ``block_size`` affects only performance: buckets over twice that size are split across tasks.
    """

    shingle_words: int = 4
    radius: int = 4
    block_size: int = 1024

    @property
    def tables(self) -> int:
        return 2 ** (self.radius + 1) - 1

    def masks(self, parent_mask: int = 0) -> list[int]:
        """Return a covering family of signed 64-bit masks for fingerprints that match under ``parent_mask``."""
        free_bits = [
            1 << bit if bit < 63 else -1 << 63
            for bit in range(64)
            if not parent_mask >> bit & 1
        ]
        vectors = range(1, self.tables + 1)
        assignments = list(zip(free_bits, cycle(vectors)))
        return [
            parent_mask
            | sum(
                bit
                for bit, bit_vector in assignments
                if (vector & bit_vector).bit_count() % 2
            )
            for vector in vectors
        ]


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash fingerprint as a long.

    A bit is set if it is set in over half of the shingles' XXH64 hashes (seed 42), including repeated shingles. Words
    are split on ASCII whitespace, lowercased (A-Z only) and joined with spaces to form shingles. A text with too few
    words is a single shingle, and null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [
                _compute_fingerprint(text_bytes or b"", shingle_words)
                for text_bytes in encoded
            ],
            pa.int64(),
        )

    return apply_text_udf(fingerprint_batch, "long", text)


def near_duplicate_groups(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for each input row.

    Only ``doc_id`` and ``text`` are read, and texts are never truncated. Duplicate rows are preserved, and a group
    with only null ids has a null ``component_id``.
    """
    scratch = ScratchDirectory(documents.sparkSession, "simhash")
    groups_df = _assign_groups(documents, col("doc_id"), settings, scratch)
    return groups_df.selectExpr(
        "member AS doc_id", "fingerprint", "first AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group, with all its columns: the row with the smallest ``doc_id``, nulls last.

    Rows are keyed by id and text hash, so this also holds for duplicate or null ids.
    A Bloom filter of the rows to drop lets most other rows skip the shuffle.
    """
    scratch = ScratchDirectory(documents.sparkSession, "simhash")
    # Use nullable fields, matching what Parquet returns, so the window and the join below share one shuffle.
    key_schema = f"struct<unnamed: boolean, doc_id: {documents.schema['doc_id'].dataType.simpleString()}, digest: long>"
    member_key = struct(isnull("doc_id"), "doc_id", xxhash64("text")).cast(key_schema)
    member_counts_df = (
        _assign_groups(documents, member_key, settings, scratch)
        .groupBy("member", "first")
        .count()
    )
    duplicates_df = member_counts_df.filter("member != first OR count > 1").selectExpr(
        "member", "member = first AS stays"
    )
    duplicates_df = scratch.keep(duplicates_df)
    candidates_df, passthrough_df = split_by_bloom_filter(
        documents.select(member_key.alias("member"), struct("*").alias("row")),
        "member",
        duplicates_df,
    )
    row_number = F.row_number().over(Window.partitionBy("member").orderBy("member"))
    deduplicated_df = (
        candidates_df.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(duplicates_df, "member", "left")
    )
    return passthrough_df.select("row.*").union(
        deduplicated_df.filter("stays IS NOT FALSE").select("row.*")
    )


def fingerprint_links(
    fingerprints_df: DataFrame, settings: SimHashSettings, scratch: ScratchDirectory
) -> DataFrame:
    """Return a linear number of edges ``(a, b)`` with the same connectivity as all links between distinct fingerprints.

    Skewed buckets are split into blocks, and each pair of blocks is compared in one tile. If that would cost more
    than a second family of masks, the bucket is first rehashed on the bits outside its own mask. At radius 4 this
    leaves about 15 free bits, which bounds the work per fingerprint regardless of how many neighbours it has.
    """
    n_tables = settings.tables
    primary_masks = settings.masks()
    masks = primary_masks + [
        mask for parent_mask in primary_masks for mask in settings.masks(parent_mask)
    ]
    table, n_blocks = col("table"), col("blocks")
    bucket = expr(
        f"fingerprint & array({', '.join(f'{mask}L' for mask in masks)})[table]"
    )

    def find_skewed_buckets(entries_df: DataFrame) -> DataFrame:
        """Estimate block counts for skewed buckets. Sampling only affects partitioning; every fingerprint is compared."""
        sample_modulus = max(settings.block_size // _SAMPLED_PER_BLOCK, 1)
        grouped_sample = entries_df.filter(
            pmod(xxhash64("fingerprint"), lit(sample_modulus)) == 0
        ).groupBy("table", "bucket")
        return grouped_sample.agg(
            ceil(count("*") * sample_modulus / settings.block_size).alias("blocks")
        ).filter(n_blocks > 2)

    def assign_buckets(df: DataFrame, table_ids: Column) -> DataFrame:
        return df.select("fingerprint", explode(table_ids).alias("table")).withColumn(
            "bucket", bucket
        )

    entries_df = assign_buckets(fingerprints_df, sequence(lit(0), lit(n_tables - 1)))
    skewed_df, needs_rehash = scratch.keep_counting(
        find_skewed_buckets(entries_df), n_blocks > n_tables
    )
    if needs_rehash:
        secondary_table_ids = sequence(
            (table + 1) * n_tables, (table + 2) * n_tables - 1
        )
        with_blocks_df = entries_df.join(skewed_df, ["table", "bucket"], "left")
        entries_df = assign_buckets(
            with_blocks_df,
            when(n_blocks > n_tables, secondary_table_ids).otherwise(array(table)),
        )
        skewed_df = scratch.keep(find_skewed_buckets(entries_df))

    block_id = pmod(F.hash("fingerprint"), n_blocks)
    other_block_ids = array_remove(sequence(lit(0), n_blocks - 1), block_id)
    tile_ids = transform(
        other_block_ids,
        lambda other_id: least(block_id, other_id) * n_blocks
        + greatest(block_id, other_id),
    )
    tiled_df = entries_df.join(skewed_df, ["table", "bucket"], "left")
    tiled_df = tiled_df.select(
        "fingerprint",
        table,
        explode_outer(when(n_blocks.isNotNull(), tile_ids)).alias("tile"),
    )
    partitioned_df = (
        tiled_df.fillna(0, "tile")
        .repartition(table, bucket, "tile")
        .withColumn("bucket", bucket)
    )
    edges_df = partitioned_df.sortWithinPartitions(
        "bucket", "table", "tile"
    ).mapInArrow(
        lambda batches: (
            _spanning_edges(rows, settings.radius) for rows in _rebatch_by_tile(batches)
        ),
        "a long, b long",
    )
    return edges_df.distinct()


def _assign_groups(
    documents: DataFrame,
    member_key: Column,
    settings: SimHashSettings,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return each row's ``member`` key, its ``fingerprint`` and the smallest key in its group as ``first``."""
    fingerprint_col = fingerprint(col("text"), settings.shingle_words)
    members_df = scratch.keep(
        documents.select(
            member_key.alias("member"), fingerprint_col.alias("fingerprint")
        )
    )
    # Collapse documents with the same fingerprint into a single graph node.
    nodes_df = scratch.keep(
        members_df.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    components_df = connected_components(
        fingerprint_links(nodes_df, settings, scratch)
    ).toDF("fingerprint", "component")
    assigned_df = nodes_df.join(components_df, "fingerprint", "left")
    assigned_df = scratch.keep(
        assigned_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives_df = join_aggregated(
        assigned_df,
        assigned_df.groupBy("component").agg(F.min("member").alias("first")),
        "component",
    )
    return members_df.join(
        representatives_df.select("fingerprint", "first"), "fingerprint"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        end = _WHITE_SPACE.search(text, start + BLOCK_BYTES).end()
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + text[start:end].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles, start = n_shingles + len(hashes), end
    if words and not n_shingles:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), _SEED)).astype(np.int64))
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted (tile key, fingerprint) rows so that no tile is split across batches."""
    pending_rows = np.empty((0, len(_TILE_KEY) + 1), np.int64)
    for batch in batches:
        rows = np.vstack(
            [
                pending_rows,
                np.column_stack(
                    [batch[name].to_numpy() for name in [*_TILE_KEY, "fingerprint"]]
                ),
            ]
        )
        last_tile_start = (rows[:, :-1] == rows[-1, :-1]).all(axis=1).argmax()
        pending_rows = rows[last_tile_start:]
        yield rows[:last_tile_start]
    yield pending_rows


def _spanning_edges(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Link each fingerprint to the smallest in its connected component, using only matches within these tiles."""
    tile_ids = np.cumsum(np.diff(rows[:, :-1], axis=0, prepend=0).any(axis=1))
    fingerprints = rows[:, -1].copy()
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    tile_ids = np.append(tile_ids, -1)
    indices = np.arange(len(rows))
    offset = 1
    while len(indices := indices[tile_ids[indices] == tile_ids[indices + offset]]):
        matches = indices[
            np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + offset]).view(np.uint64)
            )
            <= radius
        ]
        roots = _union_components(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
    is_non_root = nodes != nodes[roots]
    return pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
