import math
import random

import pytest

from tests.building import make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from tests.measuring import measured
from tillmart.llm.bit_sliced import (
    BitSlicedIndex,
    MatrixSize,
    quantise_vectors,
    tile_grid,
)
from tillmart.llm.queries import top_inner_products
from tillmart.plain_sql import load_sql

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    quantised = {
        key: [math.floor(256 * x) for x in vector] for key, vector in vectors.items()
    }
    top_k = []
    for query_id in query_ids:
        scored = sorted(
            (-sum(x * y for x, y in zip(quantised[query_id], quantised[key])), key)
            for key in quantised
            if key != query_id
        )
        top_k += [
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scored[:k], 1)
        ]
    return top_k


def test_matches_reference_sql_on_sample_data(spark, supplied):
    assert_matches_sql(
        top_inner_products(spark, supplied), supplied, load_sql("top_inner_products")
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "values",
    [[-1, 0, 1], [0.0], [-0.001, 0.3, -0.77, 1e-9, 5.5, -40_000.0, 123_456.0]],
    ids=str,
)
def test_handles_ties_signs_large_values_and_uneven_lengths_across_blocks(
    spark, values
):
    rng = random.Random(1)
    vectors = {
        key: rng.choices(values, k=rng.choice([0, 3, 7, 7]))
        for key in rng.sample(range(-999, 999), 400)
    }
    vectors_df = quantise_vectors(make_df(spark, VECTORS_SCHEMA, *vectors.items()))
    result_df = BitSlicedIndex.build(vectors_df, block_rows=150).search(
        vectors_df.filter("vec_id % 7 = 0"), k=5, tile_bytes=800
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        vectors, sorted(key for key in vectors if key % 7 == 0), 5
    )


def test_stored_index_with_many_blocks_per_tile_is_exact_and_shuffled_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillmart.llm.bit_sliced.tile_grid", lambda *_: (2, 1))
    rng = random.Random(2)
    vectors = {
        key: rng.choices([-1, 0, 0.5, 1], k=rng.choice([0, 2, 5])) for key in range(600)
    }
    vectors |= dict.fromkeys(range(0, 600, 3), [1, -1, 1, 1, 0.5, 1])
    vectors_df = quantise_vectors(make_df(spark, VECTORS_SCHEMA, *vectors.items()))
    BitSlicedIndex.build(vectors_df, block_rows=10).blocks.write.parquet(
        str(tmp_path / "index")
    )
    index = BitSlicedIndex(spark.read.parquet(str(tmp_path / "index")))
    query_ids = list(range(0, 600, 50))
    with measured(spark) as metrics:
        actual = index.search(vectors_df.filter("vec_id % 50 = 0"), k=5).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(vectors, query_ids, 5)
    # Shuffle budget: the index blocks plus, per query, its input row, one copy per shard and five hits per shard.
    assert metrics.shuffled < 2 * 60 + len(query_ids) * (1 + 2 + 2 * 5)


def test_tile_grid_bounds_tile_size_uses_all_cores_and_balances_both_sides():
    assert tile_grid(
        MatrixSize(16_000, 8000 << 20), MatrixSize(2_000_000, 1000 << 20), 64, 16 << 20
    ) == (500, 63)
    assert tile_grid(
        MatrixSize(64, 32 << 20), MatrixSize(4000, 2 << 20), 64, 16 << 20
    ) == (32, 2)
    assert tile_grid(
        MatrixSize(1, 1 << 19), MatrixSize(4000, 2 << 20), 64, 16 << 20
    ) == (1, 64)
    assert tile_grid(MatrixSize(1000, 500 << 20), MatrixSize(1, 520), 64, 16 << 20) == (
        64,
        1,
    )


def test_skips_invalid_vectors_and_deduplicates_rows(spark):
    invalid_rows = [
        (3, None),
        (4, [1, None]),
        (5, [math.nan, 1]),
        (6, [1, -math.inf]),
        (7, [1e30, 0]),
        (None, [1, 1]),
    ]
    df = make_df(
        spark, VECTORS_SCHEMA, (1, [1, 0]), (1, [1, 0]), (2, [-1, 1]), *invalid_rows
    )
    vectors_df = quantise_vectors(
        with_conflicting_columns(df, "vector block score rank")
    )
    index = BitSlicedIndex.build(vectors_df)
    assert collect_sorted_rows(index.search(vectors_df, k=5)) == [
        (1, 1, 2, -65536),
        (2, 1, 1, -65536),
    ]
    assert collect_sorted_rows(index.search(vectors_df, k=1, skip_own=False)) == [
        (1, 1, 1, 65536),
        (2, 1, 2, 131072),
    ]


def test_score_saturates_on_int64_overflow(spark):
    vectors_df = quantise_vectors(
        make_df(spark, VECTORS_SCHEMA, (1, [1e12]), (2, [-1e12]))
    )
    assert (
        collect_sorted_rows(
            BitSlicedIndex.build(vectors_df).search(vectors_df, k=1), "score"
        )
        == [(-(2**63),)] * 2
    )


def test_returns_no_rows_for_empty_index_empty_queries_or_self_match_only(spark):
    empty_df = quantise_vectors(make_df(spark, VECTORS_SCHEMA))
    single_df = quantise_vectors(make_df(spark, VECTORS_SCHEMA, (1, [1.0])))
    for vectors_df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert BitSlicedIndex.build(vectors_df).search(queries_df, k=5).collect() == []
