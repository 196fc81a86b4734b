import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tillmart.errors import ConfigurationError
from tillmart.llm.queries import document_token_counts, read_table
from tillmart.llm.token_counts import count_tokens
from tillmart.llm.transducer import transducer_for

FRAGMENTS = [
    *"ae1'!-é日😀\u0301²Ⅷ\U00031350\U0001e4f0\0\x1f",
    *" \t\n\r\xa0\x85\u2003\u180e\ufeff",
    *[
        "  ",
        " ",
        " ",
        "'s",
        "'ll",
        "'re",
        "'S",
        "ve",
        "the",
        "ing",
        "000",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ],
]


@pytest.fixture(scope="module")
def file(tokenizer_folder):
    return tokenizer_folder / "byte_bpe_50k.json"


def reference_token_counts(tokenizer_path, texts) -> list[tuple]:
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        (doc_id, len((text or "").encode()), len(encoding.ids))
        for doc_id, (text, encoding) in enumerate(zip(texts, encodings))
    ]


@pytest.mark.parametrize("chunk_bytes", [5, 64, 32_768])
def test_counts_match_reference_tokenizer_regardless_of_chunk_size(
    spark, file, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)
    ]
    assert collect_sorted_rows(
        count_tokens(make_documents(spark, texts), file, chunk_bytes=chunk_bytes)
    ) == reference_token_counts(file, texts)


@pytest.mark.parametrize("lookback", [8, 512])
def test_propagates_state_through_pretokens_longer_than_chunk_and_lookback(
    spark, file, lookback
):
    unspaced_text = "".join(generate_prose(1, 600).replace(".", "").split())
    texts = [
        prefix + unit * 2000
        for unit in ("a", "-", "0", " ", "\n", "ab", "ÃÂ")
        for prefix in ("", "x ")
    ] + [unspaced_text]
    counts_df = count_tokens(
        make_documents(spark, texts), file, chunk_bytes=301, lookback=lookback
    )
    assert collect_sorted_rows(counts_df) == reference_token_counts(file, texts)


def test_transducer_emits_tokens_incrementally_within_a_pretoken(file):
    transducer = transducer_for(file.read_text(encoding="utf-8"))
    symbols, _ = transducer.symbols(b"hello" * 100)
    states, token_counts = transducer.run(symbols, np.array([0]), np.array([500]))
    assert (
        transducer.pending_bytes(states) < 15
        and token_counts > 95
        and token_counts + transducer.closing_tokens(states) == 100
    )


def test_preserves_long_duplicate_and_null_id_rows(spark, file):
    long_text = generate_prose(1, 120_000)
    ((_, num_bytes, num_tokens),) = reference_token_counts(file, [long_text])
    documents_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        (1, long_text),
        (1, long_text),
        (1, "a"),
        (1, "a"),
        (None, long_text),
        (None, None),
    )
    counts = collect_sorted_rows(
        count_tokens(
            with_conflicting_columns(
                documents_df, "bytes n_bytes n_tokens map start digest"
            ),
            file,
        )
    )
    assert counts == [
        (None, 0, 0),
        (None, num_bytes, num_tokens),
        (1, 1, 1),
        (1, 1, 1),
        (1, num_bytes, num_tokens),
        (1, num_bytes, num_tokens),
    ]
    assert count_tokens(make_documents(spark, []), file).count() == 0


def test_supplied_document_counts_match_reference_tokenizer(spark, supplied, file):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_table(spark, supplied, "documents"), "doc_id", "text"
        )
    ]
    expected = [(*row, row[2] > 512) for row in reference_token_counts(file, texts)]
    assert collect_sorted_rows(document_token_counts(spark, supplied)) == expected


def test_unsupported_tokenizer_raises_configuration_error(spark, tokenizer_folder):
    with pytest.raises(ConfigurationError):
        count_tokens(
            make_documents(spark, ["a"]), tokenizer_folder / "word_bpe_49k.json"
        )
