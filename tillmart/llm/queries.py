"""Queries that run each operator with production settings on a folder containing one ``<table>.parquet`` per table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from tillmart.errors import ConfigurationError
from tillmart.llm.bit_sliced import BitSlicedIndex, quantise_vectors
from tillmart.llm.chat import ChatTemplate, loss_text, build_prefix_examples
from tillmart.llm.licenses import with_licenses
from tillmart.llm.mixing import MixPlan, cyclic_weights, plan_mix, with_size
from tillmart.llm.packing import SequenceLimits, pack_sequences, explode_segments
from tillmart.llm.quality_rules import calibrate_cutoffs, with_signals
from tillmart.llm.simhash import SimHashSettings, near_duplicate_groups
from tillmart.llm.token_counts import count_tokens
from tillmart.llm.url_filter import UrlRule, classify_urls
from tillmart.llm.weak_labels import fit_quality_classifier
from tillmart.scratch import materialize

NEAR_DUPLICATE_SETTINGS = SimHashSettings(shingle_words=4, radius=4)
RULE_STRATUM = "lang"
TOKEN_LIMIT = 512

URL_RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, folder: str | os.PathLike, table: str) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(folder)}/{table}.parquet")


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Build one training example per conversation reply, with the text span used to compute the loss."""
    return build_prefix_examples(read_table(spark, folder, "conversations"))


def conversation_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations and summarise their content and loss spans using only the formatted examples.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the
    concatenated replies. ``formatted_chars`` is the total length of a conversation's examples, and
    ``transcript_chars`` is the length of its last example.
    """
    template = ChatTemplate()
    parsed_turns = when(col("is_last"), template.parse(col("text")))
    examples_df = build_prefix_examples(
        turns_df, template, keep_unanswered=True
    ).withColumn("turns", parsed_turns)
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    example_stats_df = examples_df.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        struct("loss_start", loss_text(template).alias("text")).alias("reply"),
        length("text").cast("long").alias("chars"),
    )
    replies = array_join(sort_array(collect_list("reply"))["text"], "")
    return example_stats_df.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        length(replies).cast("long").alias("loss_chars"),
        sha2(replies, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.max("chars").alias("transcript_chars"),
        count("*").alias("n_examples"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses detected in each document and their match positions."""
    scanned_df = with_licenses(read_table(spark, folder, "documents"))
    return scanned_df.selectExpr(
        "doc_id",
        "size(matches) > 0 AS has_license",
        "matches.license AS licenses",
        "matches",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_SETTINGS
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"),
        _tokenizer(tokenizers, "byte_bpe_50k.json"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def weak_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score and classify each document with a weakly supervised quality classifier."""
    documents = read_table(spark, folder, "documents")
    return (
        fit_quality_classifier(documents)
        .judge(documents)
        .select("doc_id", "quality_score", "kept")
    )


def risk_controlled_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's signals and rule results, using per-language cutoffs calibrated on ``labels``."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", RULE_STRATUM
    )
    signals_df = materialize(with_signals(documents).drop("text"), "signals")
    evaluated_df = calibrate_cutoffs(
        signals_df, read_table(spark, folder, "labels"), RULE_STRATUM
    ).judge(signals_df)
    signal_cols = (
        f"signals.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    return evaluated_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", "level", "failed_rules"
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other vectors by quantised inner product for every fiftieth embedding."""
    vectors_df = quantise_vectors(read_table(spark, folder, "embeddings"), scale=256)
    return BitSlicedIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 50 = 0"), k=5
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document segment's position in the packed sequences and a checksum of its token ids."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizers).drop(
        "token_ids"
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences, padding shorter ones unless their length is a power of two."""
    return _pack_documents(read_table(spark, folder, "documents"), tokenizers)


def pack_documents(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into sequences and return one row per segment, including its token ids."""
    segments_df = explode_segments(_pack_documents(documents, tokenizers)).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "example_id",
        "token_ids",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL. Pages are joined to labels on the document id at the end of the URL path."""
    doc_id = regexp_extract(
        "url", r"://[^?#]*/(\d+)(?:/|\.html)?(?:[?#]|\z)", 1
    ).try_cast("long")
    pages_df = read_table(spark, folder, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels_by_doc = read_table(spark, folder, "labels").groupBy("doc_id")
    outcomes_df = materialize(
        labels_by_doc.agg(expr("bool_or(quality = 0 OR toxic = 1) AS bad")), "outcomes"
    )
    return classify_urls(pages_df.join(outcomes_df, "doc_id", "left"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's copy count and the number of words it contributes to the mix."""
    sizes_df = with_size(read_table(spark, folder, "documents")).select(
        "doc_id", "source", "size"
    )
    sizes_df = materialize(sizes_df, "sizes")
    assigned_df = (
        production_mix(sizes_df)
        .assign(sizes_df)
        .withColumn("taken", col("size") * col("copies"))
    )
    return assigned_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def production_mix(sizes_df: DataFrame) -> MixPlan:
    """Plan a mix with cyclic source weights 5, 2, 1, a budget of 150% of all words and at most two copies per document."""
    return plan_mix(
        sizes_df, cyclic_weights(sizes_df, [5, 2, 1]), share=1.5, most_copies=2
    )


def _pack_documents(documents: DataFrame, tokenizers: str | None) -> DataFrame:
    """Pack documents into sequences. Documents have no prompt, so every token contributes to the loss."""
    tokenizer_file = _tokenizer(tokenizers, "word_bpe_49k.json")
    limits = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)
    return pack_sequences(
        documents,
        tokenizer_file,
        end_id=1,
        limits=limits,
        pad_powers_of_two=False,
        largest_gap=16,
        by_word=True,
    )


def _tokenizer(folder: str | None, name: str) -> Path:
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return Path(folder, name)
