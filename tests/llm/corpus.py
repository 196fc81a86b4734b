"""Helpers for building small corpora. All texts in these tests are synthetic, including junk and corrupted ones."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df
from tests.measuring import measured

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    " three\xa0little  words \n",
    "ÀÉİ ΟΔΟΣ straße e\u0301 \u0301x 😀😀 日本語のテキスト",
    "nul\0inside \x1c \x85 \u2028 separators",
    "it's they'll 'quoted' 12.5% <|endoftext|> <|startoftext|>x",
    "same line\nsame line\n\n \nsame line\r\nother # * $ % & | < >",
]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few common stop words."""
    rng, sentences = random.Random(seed), []
    syllables = "ba de fi go lu ma ne or pi ra sun tel vo wen é".split()
    while num_words > 0:
        words = [
            (
                rng.choice(["the", "of", "and", "in", "to"])
                if rng.random() < 0.2
                else "".join(rng.sample(syllables, 3))
            )
            for _ in range(min(num_words, rng.randint(8, 16)))
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= len(words)
    return "".join(sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = generate_prose(seed, 60).split()
    return [
        " ".join(word + "$$$" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:10] for _ in range(6)),
    ][seed % 4]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, *enumerate(texts))


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns({name: lit("clash") for name in [*names.split(), "with.dot"]})


def write_corpus_tables(path: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), path / f"{name}.parquet")
    return str(path)


def assert_native_plan(spark: SparkSession, query: Callable[[], DataFrame]) -> None:
    with measured(spark) as metrics:
        query().collect()
    assert "Exchange" in metrics.plans and not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", metrics.plans
    )
