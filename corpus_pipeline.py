"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, and all but the last return the ``documents`` schema.
Extra columns are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmart.llm.mixing import replicate_rows, with_size
from tillmart.llm.quality_rules import calibrate_cutoffs, with_signals
from tillmart.llm.queries import (
    NEAR_DUPLICATE_SETTINGS,
    RULE_STRATUM,
    pack_documents,
    production_mix,
    read_table,
)
from tillmart.llm.simhash import drop_near_duplicates
from tillmart.llm.weak_labels import fit_quality_classifier
from tillmart.operators.narrowing import split_by_bloom_filter
from tillmart.scratch import ScratchDirectory, materialize, releasing_scratch

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the weak-label classifier.

    Texts that are null or have no words are dropped. Duplicates get the same prediction.
    """
    docs = docs.select(COLUMNS)
    return fit_quality_classifier(docs).judge(docs).filter("kept").select(COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the cutoffs calibrated for their language.

    Null is treated as its own language. Null and empty texts fail the base rules. Duplicates get the same result.
    """
    docs = docs.select(COLUMNS)
    labels = read_table(spark, sf_dir, "labels")
    maybe_labelled, _ = split_by_bloom_filter(docs, "doc_id", labels)
    cutoffs = calibrate_cutoffs(with_signals(maybe_labelled), labels, RULE_STRATUM)
    return cutoffs.judge(with_signals(docs)).filter("kept").select(COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each group.

    Texts that are null or have no words form a single group.
    """
    return drop_near_duplicates(docs.select(COLUMNS), NEAR_DUPLICATE_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source, emitting each document zero, one or two times with its original id.

    Null is treated as its own source. Texts that are null or have no words are dropped.
    """
    sized_df = with_size(docs.select(COLUMNS))
    mix = production_mix(
        materialize(sized_df.select("doc_id", "source", "size"), "sizes")
    )
    return replicate_rows(mix.assign(sized_df)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position.

    Every input row is packed, including duplicates and null texts.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = ScratchDirectory(spark, name)
        with releasing_scratch():
            docs = output_dir.keep(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = output_dir
    return docs
