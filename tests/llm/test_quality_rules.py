import math
import random

import pytest

from tests.building import make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    write_corpus_tables,
    junk,
    generate_prose,
    with_conflicting_columns,
)
from tillmart.llm.quality_rules import (
    RiskSettings,
    binomial_upper_bound,
    calibrate_cutoffs,
    with_signals,
)
from tillmart.llm.queries import read_table, risk_controlled_rules
from tillmart.plain_sql import load_sql

LABELS_SCHEMA = "doc_id long, quality int"


def assert_counts_match(verdicts_df, tables_dir) -> None:
    assert_matches_sql(
        verdicts_df.drop("kept", "level", "failed_rules"),
        tables_dir,
        load_sql("base_rule_counts"),
    )


def make_text_with_symbols(seed: int, num_symbols: int) -> str:
    return " ".join(
        word + "#" * (n < num_symbols)
        for n, word in enumerate(generate_prose(seed, 100).split())
    )


def test_edge_case_counts_match_sql_and_only_base_rules_apply_without_labels(
    spark, tmp_path
):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=size)) for size in range(80)
    ]
    boundary_texts = [
        f"{generate_prose(1, 15)} {generate_prose(2, filler_length)} {generate_prose(1, 15)}"
        for filler_length in (69, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *boundary_texts,
        junk(0),
        generate_prose(3, 19),
        generate_prose(3, 20),
        generate_prose(4, 320_000) + generate_prose(4, 30),
    ]
    tables_dir = write_corpus_tables(
        tmp_path,
        documents=make_documents(spark, texts),
        labels=make_df(spark, LABELS_SCHEMA),
    )
    verdicts_df = risk_controlled_rules(spark, tables_dir)
    assert_counts_match(verdicts_df, tables_dir)
    assert verdicts_df.filter("kept = base_failed").count() == 0


def test_rejects_junk_and_keeps_good_documents_in_supplied_data(spark, supplied):
    verdicts_df = risk_controlled_rules(spark, supplied)
    assert_counts_match(verdicts_df, supplied)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, supplied, "labels"), "doc_id"
    )
    keep_rate_by_quality = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rate_by_quality[1] >= 0.99 and keep_rate_by_quality[0] <= 0.05


@pytest.mark.parametrize(
    "events, trials", [(0, 1), (0, 59), (3, 100), (99, 100), (600, 900)]
)
def test_binomial_tail_at_upper_bound_equals_significance_level(events, trials):
    rate = binomial_upper_bound(events, trials, 0.01)
    tail_probability = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )
    assert tail_probability == pytest.approx(0.01, rel=1e-6)


@pytest.mark.usefixtures("like_a_cluster")
def test_per_stratum_false_rejection_bound_holds_on_holdout_when_classes_overlap(spark):
    rng, rows, labels = random.Random(1), [], []
    for lang, mean_symbols in (("plain", 2), ("code", 8), (None, 4)):
        for doc_id in range(len(rows), len(rows) + 1800):
            is_good = doc_id % 3 > 0
            num_symbols = round(rng.expovariate(1 / mean_symbols)) + (
                0 if is_good else 2 * mean_symbols
            )
            rows.append((doc_id, make_text_with_symbols(doc_id, num_symbols), lang))
            labels += [(doc_id, int(is_good))] * (doc_id % 3 < 2)
    signals_df = with_signals(make_df(spark, DOCUMENTS_SCHEMA, *rows))
    cutoffs = calibrate_cutoffs(
        signals_df,
        make_df(spark, LABELS_SCHEMA, *labels),
        "lang",
        RiskSettings(false_rejection=0.05, confidence=0.95),
    )

    for row in cutoffs.certificates.collect():
        assert (
            0.05
            >= row.rejection_bound
            == binomial_upper_bound(row.good_rejected, 600, (1 - 0.95) / 3)
        )
    levels = dict(collect_sorted_rows(cutoffs.certificates, "stratum", "level"))
    assert levels["plain"] > levels[None] > levels["code"] > 0
    holdout_df = (
        cutoffs.judge(signals_df)
        .filter("doc_id % 3 = 2")
        .selectExpr("lang", "int(NOT kept) AS lost")
    )
    assert all(
        0 < rejection_rate <= 0.05
        for _, rejection_rate in holdout_df.groupBy("lang").avg("lost").collect()
    )


def test_calibration_pools_small_strata_and_counts_duplicates_once(spark):
    rows = [(n, generate_prose(n, 50), "ab"[n % 2]) for n in range(100)] + [
        (100 + n, generate_prose(0, 60), "c") for n in range(200)
    ]
    rows += [
        (300, junk(0), "a"),
        (300, junk(0), "a"),
        (None, junk(4), "unseen"),
        (301, None, None),
    ]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        *((n, 1) for n in range(300)),
        (0, 1),
        (300, 0),
        (301, None),
        (None, 1),
    )
    signals_df = with_signals(
        with_conflicting_columns(
            make_df(spark, DOCUMENTS_SCHEMA, *rows),
            "signals digest stratum level row kept good",
        )
    )
    cutoffs = calibrate_cutoffs(signals_df, labels_df, "lang")
    assert collect_sorted_rows(cutoffs.certificates, "pooled", "good_labels") == [
        (True, 101)
    ]
    rejected_rows = collect_sorted_rows(
        cutoffs.judge(signals_df).filter("NOT kept"), "doc_id", "base_failed", "stratum"
    )
    assert rejected_rows == [
        (None, False, "clash"),
        (300, False, "clash"),
        (300, False, "clash"),
        (301, True, "clash"),
    ]


@pytest.mark.parametrize("pooling, lost", [(True, 3), (False, 0)])
def test_rare_stratum_has_its_own_rejection_bound_only_without_pooling(
    spark, pooling, lost
):
    rows = [(n, generate_prose(n, 50), f"language {n % 40}") for n in range(400)]
    rows += [(400 + n, make_text_with_symbols(n, 90), "code") for n in range(3)]
    rows += [(500 + n, junk(4 * n), "language 0") for n in range(20)]
    labels_df = make_df(
        spark, LABELS_SCHEMA, *((doc_id, int(doc_id < 500)) for doc_id, *_ in rows)
    )
    signals_df = with_signals(make_df(spark, DOCUMENTS_SCHEMA, *rows))
    verdicts_df = calibrate_cutoffs(
        signals_df, labels_df, "lang", RiskSettings(pool_small_strata=pooling)
    ).judge(signals_df)
    assert (
        collect_sorted_rows(verdicts_df.filter("doc_id < 500 AND NOT kept"), "lang")
        == [("code",)] * lost
    )


def test_empty_input_returns_no_verdicts(spark):
    signals_df = with_signals(make_documents(spark, []))
    assert (
        calibrate_cutoffs(signals_df, make_df(spark, LABELS_SCHEMA, (1, 1)), "lang")
        .judge(signals_df)
        .count()
        == 0
    )
