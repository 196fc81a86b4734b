"""Exact item co-occurrence counts. The input has a row per ``basket`` and ``item``; duplicates are allowed."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillmart.operators.joins import join_aggregated
from tillmart.operators.ranking import top_k_per_group
from tillmart.operators.skew import get_shuffle_partitions
from tillmart.scratch import ScratchDirectory


class Baskets:
    """Baskets stored as sorted arrays of distinct items. Large baskets are split into chunks of about ``chunk_size``."""

    def __init__(self, rows: DataFrame, chunk_size: int = 256) -> None:
        self._scratch = ScratchDirectory(rows.sparkSession, "baskets")
        self._chunk_size = chunk_size
        sizes_df, self.total = self._scratch.keep_counting(
            rows.groupBy("basket").agg(count("*").alias("rows"))
        )
        large_df, self._long = self._scratch.keep_counting(
            sizes_df.filter(col("rows") > chunk_size)
        )
        # The chunk ID is null for baskets that fit in a single chunk.
        chunk_id = pmod(xxhash64("item"), ceil(col("rows") / chunk_size))
        self._chunks = self._scratch.keep(
            _collect_chunks(
                rows.join(large_df, "basket", "left").withColumn("chunk", chunk_id)
            )
        )

    @cached_property
    def item_counts(self) -> DataFrame:
        """Each ``item`` and the number of ``baskets`` that contain it."""
        return self._scratch.keep(
            _explode_items(self._chunks)
            .groupBy("item")
            .agg(count("*").alias("baskets"))
        )

    def top_partners(self, k: int, min_support: int) -> DataFrame:
        """Return the top ``k`` co-occurring items per ``item``, requiring at least ``min_support`` shared baskets.

        The result includes ``partner``, ``together`` (count) and ``place`` (rank); ties go to the lower partner.

        Oversized baskets are not exploded into item pairs. Items that appear in the same oversized baskets form an
        equivalence class, and only classes are paired. Partners from one class that co-occur with an item only in
        oversized baskets have equal counts, so only the lowest ``k + 1`` of each class can reach any item's top ``k``.
        """
        regular_df = self._chunks.filter("chunk IS NULL")
        is_oversized = None
        if self._long:
            large_df = self._frequent_items(
                self._chunks.filter("chunk IS NOT NULL"), min_support
            )
            tiers_df = large_df.groupBy("basket").agg(
                ceil(log2(count("*"))).alias("tier")
            )
            large_df = self._scratch.keep(join_aggregated(large_df, tiers_df, "basket"))
            is_oversized = col("tier") >= _choose_oversized_tier(large_df)
            regular_df = regular_df.union(
                _collect_chunks(large_df.filter(~is_oversized))
            )

        pairs_df = _count_pairs(regular_df)
        if is_oversized is None:
            candidates_df = _symmetrise_pairs(
                pairs_df.filter(col("together") >= min_support)
            )
        else:
            candidates_df = self._with_giants(
                pairs_df, large_df.filter(is_oversized), k, min_support
            )
        return top_k_per_group(
            candidates_df, ["item"], [desc("together"), "partner"], k
        )

    def frequent_sets(self, min_support: int, max_size: int) -> DataFrame:
        """Return sorted itemsets (``items``) of size 2 to ``max_size`` in at least ``min_support`` baskets, with counts.

        Itemsets grow one item at a time. After each step, baskets are pruned to the items that formed a frequent
        itemset with the current prefix, which avoids enumerating a large basket's subsets. (MLlib's FP-growth has no
        maximum itemset size and enumerates every subset of any large basket that repeats.)
        """
        pruned_df = self._frequent_items(self._chunks, min_support)
        suffixes_df = pruned_df.groupBy("basket").agg(
            sort_array(collect_list("item")).alias("rest")
        )
        frontier_df = suffixes_df.select(
            F.slice("rest", 1, 0).alias("prefix"), "rest", lit(1).alias("weight")
        )

        itemset_dfs = []
        for _ in range(max_size - 1):
            merged_df = (
                frontier_df.filter(F.size("rest") > 1)
                .groupBy("prefix", "rest")
                .agg(F.sum("weight").alias("weight"))
            )
            extended_df = self._grown(self._scratch.keep(merged_df))
            counts = extended_df.withColumn("item", explode("rest")).groupBy(
                "prefix", "item"
            )
            counts = counts.agg(F.sum("weight").alias("baskets"))
            frequent_df, num_frequent = self._scratch.keep_counting(
                counts.filter(col("baskets") >= min_support)
            )
            itemset_dfs.append(
                frequent_df.select(
                    array_append("prefix", col("item")).alias("items"), "baskets"
                )
            )
            if not num_frequent:
                break

            next_items_df = self._scratch.keep(
                frequent_df.groupBy("prefix").agg(collect_list("item").alias("useful"))
            )
            frontier_df = extended_df.filter(F.size("rest") > 1).join(
                next_items_df, "prefix"
            )
            frontier_df = frontier_df.select(
                "prefix", array_intersect("rest", "useful").alias("rest"), "weight"
            )
        return reduce(DataFrame.union, itemset_dfs)

    def _frequent_items(self, chunks_df: DataFrame, min_support: int) -> DataFrame:
        return _explode_items(chunks_df).join(
            self.item_counts.filter(col("baskets") >= min_support), "item", "left_semi"
        )

    def _grown(self, frontier_df: DataFrame) -> DataFrame:
        """Extend each prefix with each item in ``rest``, splitting long arrays into shards of about one chunk's pairs."""
        last_index = F.size("rest") - 2
        num_shards = ceil((F.size("rest") / self._chunk_size) ** 2).cast("int")
        shard_id = explode(sequence(lit(0), least(num_shards - 1, last_index)))
        large_df = frontier_df.filter(num_shards > 1).withColumn("share", shard_id)
        repartitioned_df = large_df.repartition(
            get_shuffle_partitions(frontier_df.sparkSession)
        )
        sharded_df = (
            frontier_df.filter(num_shards == 1)
            .withColumn("share", lit(0))
            .union(repartitioned_df)
        )
        exploded_df = sharded_df.withColumn(
            "index", explode(sequence("share", last_index, num_shards))
        )
        prefix = array_append("prefix", col("rest")[col("index")])
        return exploded_df.select(
            prefix.alias("prefix"), _items_after("rest").alias("rest"), "weight"
        )

    def _with_giants(
        self, pairs_df: DataFrame, oversized_df: DataFrame, k: int, min_support: int
    ) -> DataFrame:
        """Combine regular baskets' pair counts with oversized baskets' items into ordered top-k candidate pairs."""
        # Each equivalence class is identified by its lowest item, which represents it when pairing oversized baskets.
        signatures_df = self._scratch.keep(
            oversized_df.groupBy("item").agg(_basket_set_digest().alias("baskets"))
        )
        lowest_items_df = self._scratch.keep(
            top_k_per_group(signatures_df, ["baskets"], ["item"], k + 1)
        )
        representatives_df = lowest_items_df.filter("place = 1")
        class_ids_df = representatives_df.select("baskets", col("item").alias("class"))
        item_classes_df = self._scratch.keep(
            signatures_df.join(class_ids_df, "baskets").drop("baskets")
        )
        cross_class_df = _symmetrise_pairs(
            _count_pairs(
                self._scratch.keep(
                    _collect_chunks(
                        oversized_df.join(representatives_df, "item", "left_semi")
                    )
                )
            )
        )
        class_pairs_df = cross_class_df.union(
            representatives_df.select("item", "item", "baskets.size")
        )
        class_pairs_df = self._scratch.keep(
            class_pairs_df.toDF("class", "partner_class", "shared")
        )

        pair_totals_df = (
            pairs_df.join(item_classes_df, "item", "left")
            .join(item_classes_df.toDF("partner", "partner_class"), "partner", "left")
            .join(class_pairs_df, ["class", "partner_class"], "left")
            .withColumn("together", col("together") + coalesce("shared", lit(0)))
            .filter(col("together") >= min_support)
        )
        # Keep ``k + 1`` partners per class because one of them may be the item itself.
        partners_df = lowest_items_df.join(class_ids_df, "baskets").selectExpr(
            "item AS partner", "class AS partner_class"
        )
        class_partners_df = class_pairs_df.filter(col("shared") >= min_support).join(
            partners_df, "partner_class"
        )
        top_partners_df = top_k_per_group(
            class_partners_df, ["class"], [desc("shared"), "partner"], k + 1
        )
        class_candidates_df = (
            join_aggregated(item_classes_df, top_partners_df, "class")
            .filter("item != partner")
            .select("item", "partner", "shared")
        )
        candidates_df = _symmetrise_pairs(pair_totals_df).union(class_candidates_df)
        return candidates_df.groupBy("item", "partner").agg(
            F.max("together").alias("together")
        )


def _collect_chunks(items_df: DataFrame) -> DataFrame:
    return items_df.groupBy("basket", "chunk").agg(
        sort_array(collect_set("item")).alias("items")
    )


def _explode_items(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.select("basket", "chunk", explode("items").alias("item"))


def _items_after(array_col: str) -> Column:
    return F.slice(array_col, col("index") + 2, F.size(array_col))


def _basket_set_digest() -> Column:
    """Aggregate a set of baskets into its size and a 128-bit digest, since the set may be too large to collect."""
    digest_parts = (
        bit_xor(xxhash64(lit(seed), "basket")).alias(f"digest{seed}") for seed in (1, 2)
    )
    return struct(count("*").alias("size"), *digest_parts)


def _choose_oversized_tier(large_df: DataFrame) -> int:
    """Choose the oversized-basket tier threshold that generates the fewest pairs. This only affects performance.

    A basket in tier ``t`` has up to ``2 ** t`` items. A lower threshold leaves fewer baskets to explode, but splits
    the items into more equivalence classes.
    """
    basket_counts = dict(
        large_df.groupBy("tier").agg(count_distinct("basket")).collect()
    )
    if len(basket_counts) < 2:
        return min(basket_counts, default=0)
    candidates_df = large_df.withColumn(
        "choice", explode(lit(list(basket_counts)))
    ).filter("tier >= choice")
    signatures_df = candidates_df.groupBy("choice", "item").agg(
        _basket_set_digest().alias("baskets")
    )
    class_counts = dict(
        signatures_df.groupBy("choice").agg(count_distinct("baskets")).collect()
    )

    def estimate_pair_count(threshold: int) -> int:
        sizes = {
            tier: (
                min(2**tier, class_counts[threshold]) if tier >= threshold else 2**tier
            )
            for tier in basket_counts
        }
        return sum(basket_counts[tier] * size**2 for tier, size in sizes.items())

    return min(sorted(basket_counts), key=estimate_pair_count)


def _count_pairs(chunks_df: DataFrame) -> DataFrame:
    """Count baskets per pair with ``item < partner``. Each unit of work is one chunk, or two from the same basket."""
    within_chunk_df = chunks_df.select(
        "items", posexplode("items").alias("index", "item")
    )
    within_chunk_df = within_chunk_df.select(
        "item", explode(_items_after("items")).alias("partner")
    )

    split_df = chunks_df.dropna(subset="chunk")
    chunk_pairs_df = split_df.join(
        split_df.toDF("basket", "other_chunk", "others"), "basket"
    ).filter("chunk < other_chunk")
    cross_chunk_df = (
        chunk_pairs_df.repartition(
            get_shuffle_partitions(chunks_df.sparkSession),
            "basket",
            "chunk",
            "other_chunk",
        )
        .select("others", explode("items").alias("one"))
        .select("one", explode("others").alias("other"))
        .select(
            least("one", "other").alias("item"),
            greatest("one", "other").alias("partner"),
        )
    )
    return (
        within_chunk_df.union(cross_chunk_df)
        .groupBy("item", "partner")
        .agg(count("*").alias("together"))
    )


def _symmetrise_pairs(pairs_df: DataFrame) -> DataFrame:
    reversed_pair = struct(col("partner").alias("item"), col("item").alias("partner"))
    return pairs_df.select(
        inline(array(struct("item", "partner"), reversed_pair)), "together"
    )
