import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    make_documents,
    write_corpus_tables,
    generate_prose,
    with_conflicting_columns,
)
from tillmart.llm.mixing import plan_mix, replicate_rows, with_size
from tillmart.llm.queries import production_mix, source_mix
from tillmart.plain_sql import load_sql

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


@pytest.mark.parametrize("data", ["supplied", "odd"])
def test_targets_are_allocated_by_weight_and_met_within_half_a_document(
    spark, supplied, tmp_path, data
):
    sources = [None, "", "B", "a", "é", "\uffff", "😀"]
    rows = [
        (n, generate_prose(n, 1 + n % 7 * n), None, sources[n % 7]) for n in range(140)
    ]
    rows += [(140, generate_prose(1, 300_000), None, "a")]
    rows += [
        (200 + n, text, None, "odd" if n > 2 else "wordless")
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    folder = (
        supplied
        if data == "supplied"
        else write_corpus_tables(
            tmp_path, documents=make_df(spark, DOCUMENTS_SCHEMA, *rows)
        )
    )
    mixed_df = source_mix(spark, folder)
    assert_matches_sql(
        mixed_df.select("doc_id", "size", "source_size", "target"),
        folder,
        load_sql("source_targets"),
    )
    assert mixed_df.where("taken NOT IN (0, size, 2 * size)").count() == 0
    totals = mixed_df.groupBy("source").agg(
        F.max("target"), F.sum("taken"), F.max("size")
    )
    for _, target, sampled_size, max_doc_size in totals.collect():
        assert abs(sampled_size - target) <= max_doc_size / 2 + 1e-4 * target


@pytest.mark.usefixtures("like_a_cluster")
def test_exponentially_tilted_rates_meet_targets_with_unbiased_deterministic_rounding(
    spark,
):
    rng = random.Random(1)
    weights = {"rare": 0.02, "less": 0.6, "more": 1.4, "brim": 1.98}
    sizes = [1 + round(rng.lognormvariate(5, 1.2)) for _ in range(1500)]
    sizes_df = make_df(
        spark,
        SIZES,
        *((n, source, size) for source in weights for n, size in enumerate(sizes)),
    )
    runs = (
        plan_mix(df, make_df(spark, WEIGHTS, *weights.items())).assign(df)
        for df in (sizes_df, sizes_df.repartition(5))
    )
    mixed_pdf, repartitioned_pdf = (
        run.toPandas().sort_values(["source", "doc_id"]) for run in runs
    )
    assert mixed_pdf["copies"].tolist() == repartitioned_pdf["copies"].tolist()
    for source, group in mixed_pdf.groupby("source"):
        rate, size, copies = (
            group[name].to_numpy() for name in ("rate", "size", "copies")
        )
        assert rate @ size == pytest.approx(weights[source] * sum(sizes), rel=2e-5)
        tilt = np.log(rate[size.argmin()]) / size.min()
        assert rate == pytest.approx(np.exp(np.minimum(tilt * size, np.log(2))))
        assert (np.abs(copies - rate) < 1).all()
        assert np.mean((copies - rate)[size < np.median(size)]) == pytest.approx(
            0, abs=0.05
        )


def test_handles_edge_case_rows_and_missing_weights(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c", None, None),
        (2, None, None, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, *rows, (3, "d", None, "unweighted")),
        "size key row draw copies tilt",
    )
    mix = plan_mix(
        with_size(docs),
        make_df(spark, WEIGHTS, (None, 1.0), ("absent", 9.0)),
        share=5,
        most_copies=3,
    )
    replicated_df = replicate_rows(mix.assign(with_size(docs)))
    assert (
        collect_sorted_rows(replicated_df, "doc_id", "key")
        == [(None, "clash")] * 3 + [(1, "clash")] * 6
    )


def test_empty_input_returns_no_rows(spark):
    sized_df = with_size(make_documents(spark, []))
    assert production_mix(sized_df).assign(sized_df).count() == 0


def test_plan_has_no_python_udfs(spark, data_root):
    assert_native_plan(spark, lambda: source_mix(spark, str(data_root / "sf0.001")))
