import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.building import make_df, settings
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    write_corpus_tables,
    generate_prose,
    with_conflicting_columns,
    tokenize_words,
)
from tillmart.llm.queries import simhash_groups
from tillmart.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from tillmart.scratch import ScratchDirectory


def plain_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in tokenize_words(text)]
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [
            xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
            for start in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_fingerprints_within_hamming_radius_collide_under_at_least_one_mask(radius):
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), radius)],
        np.uint64,
    )
    masks = np.array(SimHashSettings(radius=radius).masks()).view(np.uint64)
    assert (
        np.any([differences & mask == 0 for mask in masks], axis=0).all()
        and np.bitwise_count(masks).min() >= 32
    )


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    words, texts = generate_prose(1, 600).split(), [
        *EDGE_CASE_TEXTS,
        "two words",
        generate_prose(2, 350_000),
        generate_prose(2, 350_000) + " more",
    ]
    for step in range(60):
        words[step * 10] = "EDITED"
        texts += [" ".join(words), generate_prose(100 + step // 2, 30)]
    fingerprints = list(map(plain_fingerprint, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = brute_force_components(range(len(texts)), edges)
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 4
        for node, root in component_ids.items()
    )
    groups_df = simhash_groups(
        spark, write_corpus_tables(tmp_path, documents=make_documents(spark, texts))
    )
    assert collect_sorted_rows(groups_df) == [
        (node, f"{fingerprint:016x}", component_ids[node])
        for node, fingerprint in enumerate(fingerprints)
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("block_size", [8, 1], ids=["in tiles", "covered again"])
def test_splitting_skewed_buckets_across_tasks_preserves_connected_components(
    spark, block_size
):
    rng = random.Random(1)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(40), rng.randint(2, 7)))
        for _ in range(500)
    }
    expected_edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 4
    ]
    max_bucket_size = max(
        Counter(
            (mask, fingerprint & mask)
            for fingerprint in fingerprints
            for mask in SimHashSettings().masks()
        ).values()
    )
    assert max_bucket_size > 2 * block_size and (max_bucket_size > 31 * block_size) == (
        block_size == 1
    )
    nodes_df = make_df(
        spark, "fingerprint long", *((fingerprint,) for fingerprint in fingerprints)
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        actual_edges = collect_sorted_rows(
            fingerprint_links(
                nodes_df,
                SimHashSettings(block_size=block_size),
                ScratchDirectory(spark, "test"),
            )
        )
    expected_components = brute_force_components(fingerprints, expected_edges)
    assert (
        brute_force_components(fingerprints, actual_edges) == expected_components
        and 10 < len(set(expected_components.values())) < 400
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  B"),
        (None, "a b"),
        (None, "c"),
        (None, "d"),
        (5, "e"),
        (3, None),
        (2, ""),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, *rows),
        "member row copy fingerprint component_id first",
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (None, "d"),
        (2, ""),
        (5, "a b"),
        (5, "e"),
    ]
    groups = collect_sorted_rows(
        near_duplicate_groups(documents_df), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (None, None),
        (None, 5),
        (2, 2),
        (3, 2),
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 5),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0
