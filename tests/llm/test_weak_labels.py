import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    generate_prose,
    with_conflicting_columns,
)
from tillmart.llm.queries import read_table, weak_label_quality
from tillmart.llm.weak_labels import fit_label_model, fit_quality_classifier


def collect_kept_flags(verdicts_df) -> list[bool]:
    return [kept for _, kept in collect_sorted_rows(verdicts_df, "doc_id", "kept")]


@pytest.fixture(scope="module")
def classifier(spark):
    """Fit a quality classifier on a corpus where a third of the rows are duplicates of one junk document."""
    texts = [
        *(generate_prose(n, 20 + n) for n in range(300)),
        *map(junk, range(60)),
        *[junk(0)] * 180,
        *EDGE_CASE_TEXTS,
    ]
    corpus_df = with_conflicting_columns(
        make_documents(spark, texts), "digest votes counts features"
    )
    return fit_quality_classifier(corpus_df, training_rows=250)


def test_label_model_recovers_accuracies_without_ground_truth_and_beats_majority_vote():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.98, 0.9, 0.8, 0.7, 0.6, 0.95])
    accuracy_on_bad = np.array([0.9, 0.6, 0.85, 0.55, 0.6, 0.3])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 6)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 6)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    estimates = [model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert estimates == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good.T)
        > np.mean((votes.sum(axis=1) >= 0) == is_good.T) + 0.03
    )


def test_keeps_unseen_prose_and_rejects_unseen_junk(spark, classifier):
    texts = [
        *(generate_prose(1000 + n, 5 + 7 * n) for n in range(50)),
        *map(junk, range(1000, 1040)),
    ]
    assert (
        collect_kept_flags(classifier.judge(make_documents(spark, texts)))
        == [True] * 50 + [False] * 40
    )


def test_classifies_long_text_without_truncation(spark, classifier):
    texts = [
        generate_prose(1, 400_000),
        generate_prose(1, 5000) + " ".join(map(junk, range(2000))),
    ]
    assert collect_kept_flags(classifier.judge(make_documents(spark, texts))) == [
        True,
        False,
    ]


def test_flags_blank_texts_as_rejected_and_preserves_rows_and_columns(
    spark, classifier
):
    documents_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        (None, generate_prose(1, 50)),
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, generate_prose(1, 50))] * 2,
    )
    verdicts_df = classifier.judge(
        with_conflicting_columns(documents_df, "kept quality_score votes")
    )
    assert collect_kept_flags(verdicts_df) == [
        True,
        False,
        False,
        False,
        True,
        True,
    ] and {*documents_df.columns, "votes"} < {*verdicts_df.columns}


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], [generate_prose(n, 5 + 9 * n) for n in range(60)]],
    ids=len,
)
def test_classifier_trained_without_junk_keeps_all_prose(spark, texts):
    model = fit_quality_classifier(make_documents(spark, texts))
    assert collect_kept_flags(
        model.judge(make_documents(spark, [*texts, generate_prose(99, 40)]))
    ) == [*map(bool, texts), True]


def test_verdicts_agree_with_held_out_manual_labels(spark, supplied):
    labelled_df = weak_label_quality(spark, supplied).join(
        read_table(spark, supplied, "labels"), "doc_id"
    )
    keep_rate_by_quality = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_quality[1] >= 0.98 and keep_rate_by_quality[0] <= 0.05
