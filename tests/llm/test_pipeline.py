from collections import Counter

import pytest

import corpus_pipeline
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    write_corpus_tables,
    junk,
    generate_prose,
    with_conflicting_columns,
)
from tillmart.scratch import materialize

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_drops_only_the_expected_rows(spark, tmp_path):
    clean_rows = [
        (n, generate_prose(n, 80), ["en", None][n % 2], [None, "a", "b"][n % 3])
        for n in range(150)
    ]
    clean_rows += [
        (150, generate_prose(150, 50_000), "en", "a"),
        (None, generate_prose(151, 80), None, None),
    ]
    low_quality_rows = [
        (200 + n, text, "en", "a")
        for n, text in enumerate([*map(junk, range(24)), None, ""])
    ]
    short_rows = [(300, generate_prose(300, 12), "en", "a")]
    duplicate_rows = [
        clean_rows[0],
        (400, clean_rows[1][1], "en", "b"),
        (401, clean_rows[150][1] + " Edited.", "en", "b"),
    ]
    documents_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        *clean_rows,
        *low_quality_rows,
        *short_rows,
        *duplicate_rows,
    )
    tables_dir = write_corpus_tables(
        tmp_path, labels=make_df(spark, LABELS_SCHEMA, *((n, 1, 0) for n in range(150)))
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(
            stage_outputs[-1] if stage_outputs else documents_df,
            "kept size member signals copies prompt",
        )
        stage_outputs.append(materialize(stage(spark, input_df, tables_dir), "stage"))
    after_classifier, after_rules, after_dedup, after_mixing = (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))
        for df in stage_outputs[:4]
    )
    assert all(df.dtypes == documents_df.dtypes for df in stage_outputs[:4])
    assert after_classifier == Counter(
        row[0] for row in clean_rows + short_rows + duplicate_rows
    )
    assert after_rules == Counter(row[0] for row in clean_rows + duplicate_rows)
    assert after_dedup == Counter(row[0] for row in clean_rows)
    assert after_mixing.keys() <= after_dedup.keys() and set(after_mixing.values()) == {
        1,
        2,
    }
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(
                stage_outputs[4].filter("start = 0"), "doc_id"
            )
        )
        == after_mixing
    )


@pytest.mark.parametrize("stage, rows", [(0, 0), (1, 0), (2, 1), (3, 0), (4, 3)])
def test_each_stage_handles_all_null_rows(spark, tmp_path, stage, rows):
    tables_dir = write_corpus_tables(tmp_path, labels=make_df(spark, LABELS_SCHEMA))
    blank_df = make_df(spark, DOCUMENTS_SCHEMA, (), (), (1, ""))
    assert (
        len(corpus_pipeline.STAGES[stage][1](spark, blank_df, tables_dir).collect())
        == rows
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    tables_dir = write_corpus_tables(
        tmp_path,
        documents=make_documents(spark, []),
        labels=make_df(spark, LABELS_SCHEMA),
    )
    assert corpus_pipeline.run(spark, tables_dir).count() == 0
