import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    write_corpus_tables,
    generate_prose,
    with_conflicting_columns,
)
from tillmart.llm.chat import build_prefix_examples
from tillmart.llm.packing import (
    SequenceLimits,
    Segment,
    pack_sequences,
    explode_segments,
    bin_pack_examples,
)
from tillmart.llm.queries import (
    pack_documents,
    packed_pieces,
    packed_sequences,
    read_table,
)
from tillmart.llm.token_ids import Encoder


def make_example(doc_id: int, num_tokens: int, num_loss_tokens: int) -> Segment:
    return Segment(
        doc_id, num_tokens, 0, num_tokens - num_loss_tokens, np.arange(num_tokens)
    )


@pytest.mark.parametrize("data", ["supplied", "odd"])
def test_packs_each_token_once_into_contiguous_nearly_full_sequences(
    spark, supplied, tokenizer_folder, tmp_path, data
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 120_000),
        "x" * 30_000,
        *(generate_prose(n, 500) for n in range(30)),
    ]
    tables_dir = (
        supplied
        if data == "supplied"
        else write_corpus_tables(tmp_path, documents=make_documents(spark, texts))
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / "word_bpe_49k.json"))
    documents = collect_sorted_rows(
        read_table(spark, tables_dir, "documents"), "doc_id", "text"
    )
    encodings = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False)
        for doc_id, text in documents
    }
    tokens_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in encodings.items()
    }

    segments = collect_sorted_rows(packed_pieces(spark, tables_dir))
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in segments:
        assert (start, doc_tokens) == (doc_offsets[doc_id], len(tokens_by_doc[doc_id]))
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    for sequence_id, offset, length in sorted(
        (row[5], row[6], row[2]) for row in segments
    ):
        assert offset == sequence_lengths[sequence_id] and length > 0
        sequence_lengths[sequence_id] += length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() >= 0.99 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize(
    "rare", ["", "\u0301\u0323\u212bΣ日😀\u2003"], ids=["latin", "any"]
)
def test_word_encoding_matches_full_text_encoding_for_new_cached_and_evicted_words(
    tokenizer_folder, rare, monkeypatch
):
    monkeypatch.setattr("tillmart.llm.token_ids._MOST_KNOWN_WORDS", 3000)
    rng = random.Random(1)
    encoder = Encoder(
        (tokenizer_folder / "word_bpe_49k.json").read_text(encoding="utf-8")
    )
    frequent_fragments = [*"aesJ1.,'! \n\xa0İ", "'s", "<|endoftext|>", *rare]
    fragments = [*map(chr, range(0x300)), *frequent_fragments * 100]
    for _ in range(10):
        texts = pa.array(
            ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
        )
        actual = encoder.by_word(texts)
        expected = encoder.whole(texts)
        assert np.array_equal(actual.bounds, expected.bounds) and np.array_equal(
            actual.values, expected.values
        )


def test_dot_product_heuristic_pairs_complementary_examples():
    long_completions = [make_example(n, 50, 45) for n in range(20)]
    short_completions = [make_example(n, 50, 5) for n in range(20, 40)]
    sequences = list(
        bin_pack_examples(
            short_completions + long_completions,
            SequenceLimits(tokens=100, segments=4, loss_tokens=50),
            None,
            pool_size=64,
        )
    )
    # First-fit packing in input order would need 30 sequences.
    assert len(sequences) == 20


@pytest.mark.parametrize("largest_gap", [None, 0])
def test_respects_all_limits_and_splits_examples_only_when_allowed(largest_gap):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    sizes = [rng.choice([2, 3, 10, 30, 60, 200]) for _ in range(600)]
    examples = [
        make_example(doc_id, size, rng.randint(1, size))
        for doc_id, size in enumerate(sizes)
    ]
    sequences = list(bin_pack_examples(examples, limits, largest_gap, pool_size=32))
    segments_by_doc = defaultdict(list)
    loads = np.array(
        [
            np.sum([segment.demand for segment in sequence], axis=0)
            for sequence in sequences
        ]
    )
    assert loads.max(axis=0).tolist() == [64, 3, 24]
    for segment in sorted(
        (segment for sequence in sequences for segment in sequence),
        key=lambda segment: segment.start,
    ):
        segments_by_doc[segment.doc_id].append(segment)
    for example in examples:
        segments = segments_by_doc[example.doc_id]
        assert (
            np.concatenate([segment.ids for segment in segments]).tolist()
            == example.ids.tolist()
        )
        assert sum(segment.context for segment in segments) == example.context
        assert largest_gap is not None or (len(segments) == 1) == (
            example.demand[0] <= 64 and example.demand[2] <= 24
        )


def test_duplicate_documents_share_a_sequence_only_if_nothing_else_fits():
    limits = SequenceLimits(tokens=100, segments=8, loss_tokens=100)
    duplicated_examples = [
        make_example(doc_id, 25, 25) for doc_id in range(40) for _ in range(2)
    ]
    assert [
        len({segment.doc_id for segment in sequence})
        for sequence in bin_pack_examples(duplicated_examples, limits, None, 128)
    ] == [4] * 20
    assert [
        len(sequence)
        for sequence in bin_pack_examples(
            [make_example(1, 25, 25)] * 80, limits, None, 128
        )
    ] == [4] * 20


def test_duplicate_rows_can_be_reassembled_from_segments(spark, tokenizer_folder):
    text = generate_prose(1, 40)
    tokenizer_path = tokenizer_folder / "byte_bpe_50k.json"
    documents_df = make_df(
        spark, DOCUMENTS_SCHEMA, *[(1, text), (None, text)] * 4
    ).repartition(3)
    segments_df = explode_segments(
        pack_sequences(
            documents_df,
            tokenizer_path,
            50256,
            SequenceLimits(32, 8, 32),
            largest_gap=0,
        )
    )
    tokens_by_example = defaultdict(list)
    for example_id, _, token_ids in collect_sorted_rows(
        segments_df, "example_id", "start", "token_ids"
    ):
        tokens_by_example[example_id] += np.frombuffer(token_ids, "<u4").tolist()
    assert (
        list(tokens_by_example.values())
        == [[*Tokenizer.from_file(str(tokenizer_path)).encode(text).ids, 50256]] * 8
    )


@pytest.mark.parametrize("words, stored", [(0, 1), (6, 2048), (7, 8), (2047, 2048)])
def test_pads_document_sequence_unless_length_is_a_power_of_two(
    spark, tmp_path, words, stored
):
    sequence = packed_sequences(
        spark,
        write_corpus_tables(tmp_path, documents=make_documents(spark, ["a " * words])),
    ).first()
    assert (sequence.n_tokens, len(sequence.token_ids)) == (words + 1, 4 * stored)


def test_excludes_prompt_from_loss_and_pads_unused_positions(spark, tokenizer_folder):
    # Synthetic instruction data.
    instructions_df = make_df(
        spark,
        "doc_id long, question string, text string",
        (1, "Hello world", " yes"),
        (2, None, None),
    )
    tokenizer_path = tokenizer_folder / "byte_bpe_50k.json"
    limits = SequenceLimits(tokens=8, segments=2, loss_tokens=3)
    sequences_df = pack_sequences(
        instructions_df.coalesce(1),
        tokenizer_path,
        50256,
        limits,
        prompt="question",
        pad_id=7,
    )
    assert np.frombuffer(sequences_df.first().token_ids, "<u4").tolist() == [
        15496,
        995,
        3763,
        50256,
        50256,
        7,
        7,
        7,
    ]
    assert collect_sorted_rows(
        explode_segments(sequences_df), "doc_id", "offset", "length", "loss_tokens"
    ) == [(1, 0, 4, 2), (2, 4, 1, 1)]


def test_supplied_conversations_reach_all_limits_with_near_optimal_sequence_count(
    spark, supplied, tokenizer_folder
):
    examples_df = build_prefix_examples(
        read_table(spark, supplied, "conversations")
    ).selectExpr(
        "conv_id * 100 + n_turns AS doc_id",
        "left(text, int(loss_start)) AS context",
        "substring(text, int(loss_start) + 1) AS text",
    )
    tokenizer_path = tokenizer_folder / "byte_bpe_50k.json"
    limits = (2048, 3, 768)
    segments_pdf = explode_segments(
        pack_sequences(
            examples_df.repartition(1),
            tokenizer_path,
            50256,
            SequenceLimits(*limits),
            prompt="context",
        )
    ).toPandas()
    loads_pdf = (
        segments_pdf.assign(segments=1)
        .groupby("sequence_id")[["length", "segments", "loss_tokens"]]
        .sum()
    )
    assert (
        tuple(loads_pdf.max()) == limits
        and len(loads_pdf) <= 1.15 * (loads_pdf.sum() / limits).max()
    )


def test_packing_is_order_independent_with_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, "d e")]
    results = [
        collect_sorted_rows(
            pack_documents(
                with_conflicting_columns(
                    make_df(spark, DOCUMENTS_SCHEMA, *ordered_rows),
                    "prompt segments start",
                ).coalesce(1)
            )
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and [row[:3:2] for row in results[0]] == [
        (None, 2),
        (1, 3),
        (1, 3),
        (2, 1),
        (3, 3),
    ]
    assert pack_documents(make_documents(spark, [])).count() == 0
