"""Tests that evaluate the models on held-out data."""

from datetime import date
from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.building import make_call, a_return, make_invoice, make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tillmart.functions.codes import ANSWERED, INVOICE_TYPE, MISSED, has_type
from tillmart.plain_sql import load_sql
from tillmart.plans.models.call_answer import call_answer_model
from tillmart.plans.models.demand import product_demand_forecast
from tillmart.plans.models.evaluation import QualityMetrics, evaluate_predictions
from tillmart.plans.models.return_risk import fit_return_risk, score_return_risk
from tillmart.plans.models.segments import (
    FEATURES,
    SegmentModel,
    account_activity,
    account_segments,
)
from tillmart.sources import Tables


def area_under_curve(scores_pdf: pd.DataFrame, label_col: str) -> float:
    positive_ranks = scores_pdf.probability.rank()[scores_pdf[label_col]]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scores_pdf) - len(positive_ranks)
    )


def test_auc_counts_tied_scores_as_half(spark):
    scores_df = make_df(
        spark,
        "hit boolean, probability double",
        (True, 1.0),
        (True, 0.5),
        (False, 0.5),
        (False, 0.0),
    )
    assert evaluate_predictions(scores_df, "hit") == QualityMetrics(
        rows=4, auc=0.875, brier=0.125
    )


@pytest.fixture(scope="module")
def risk_model(spark, supplied, tmp_path_factory):
    model_path = tmp_path_factory.mktemp("models") / "risk"
    fit_return_risk(spark, supplied, model_path)
    return model_path


def test_return_risk_meets_holdout_auc_threshold_without_label_leakage(
    spark, supplied, risk_model
):
    scores_df = score_return_risk(spark, supplied, risk_model)
    assert_matches_sql(
        scores_df.drop("probability"), supplied, load_sql("scored_invoices")
    )
    assert area_under_curve(scores_df.toPandas(), "returned") >= 0.58

    tables = Tables(spark, supplied)
    filtered_headers_df = tables.read("vista_documento").where(
        has_type(INVOICE_TYPE) | (col("fecha_documento") < "2024-06-01")
    )
    rescored_df = score_return_risk(
        spark, tables.replacing(vista_documento=filtered_headers_df), risk_model
    )
    columns = "cod_documento", "probability"
    assert dict(collect_sorted_rows(rescored_df, *columns)) == pytest.approx(
        dict(collect_sorted_rows(scores_df, *columns))
    )


def test_return_risk_meets_higher_auc_threshold_with_more_training_data(
    spark, data_root, tmp_path
):
    fit_return_risk(spark, data_root / "sf0.1", tmp_path / "risk")
    scores_pdf = score_return_risk(
        spark, data_root / "sf0.1", tmp_path / "risk"
    ).toPandas()
    assert len(scores_pdf) >= 4000 and area_under_curve(scores_pdf, "returned") >= 0.63


def test_return_risk_scores_every_invoice_in_edge_case_data(spark, awkward, risk_model):
    scores_df = score_return_risk(spark, awkward, risk_model)
    assert_matches_sql(
        scores_df.drop("probability"), awkward, load_sql("scored_invoices")
    )
    assert scores_df.toPandas().probability.between(0, 1).all()


def test_return_label_uses_inclusive_thirty_day_window_from_invoice_timestamp(
    spark, tables, risk_model
):
    returned_at = {
        "before": "2024-07-01 09:59",
        "at once": "2024-07-01 10:00",
        "last": "2024-07-31 10:00",
        "late": "2024-07-31 10:01",
    }
    headers = [make_invoice(code) for code in returned_at]
    headers += [
        a_return(f"R {code}", ts, cod_documento_origen=code)
        for code, ts in returned_at.items()
    ]
    scores_df = score_return_risk(spark, tables(vista_documento=headers), risk_model)
    assert collect_sorted_rows(scores_df.where("returned"), "cod_documento") == [
        ("at once",),
        ("last",),
    ]


def test_call_answer_model_meets_holdout_auc_threshold(spark, supplied):
    scores_df = call_answer_model(spark, supplied)
    assert_matches_sql(
        scores_df.drop("probability"), supplied, load_sql("scored_calls")
    )
    assert area_under_curve(scores_df.toPandas(), "answered") >= 0.7


def test_call_answer_model_avoids_label_leakage_and_scores_unseen_time_slots(
    spark, tables
):
    calls = [
        make_call(0, "2023-12-25 10:00", ANSWERED),
        make_call(1, "2024-01-01 10:30", ANSWERED),
        make_call(2, "2024-01-01 10:30", MISSED),
        make_call(3, "2025-06-01 03:00", MISSED),
        make_call(4, "2024-01-01 10:30", "Ocupada"),
    ]
    scores = dict(
        collect_sorted_rows(
            call_answer_model(spark, tables(fact_atencion_telefonica=calls)).drop(
                "answered"
            )
        )
    )
    assert scores.keys() == {1, 2, 3} and 1 > scores[1] == scores[2] > scores[3] == 0.5


def test_forecast_outperforms_naive_last_week_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    forecast_df = product_demand_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast"), data_dir, load_sql("forecast_weeks")
    )

    forecast_pdf = forecast_df.toPandas()
    sales_pdf = (
        Tables(spark, data_dir)
        .read("venta01", "cod_produc", "fecha", "cantidad")
        .toPandas()
    )
    last_week_pdf = sales_pdf[
        sales_pdf.fecha.between("2024-08-26", "2024-09-02", inclusive="left")
        & sales_pdf.cantidad.gt(0)
    ]
    naive_forecast = forecast_pdf.cod_produc.map(
        last_week_pdf.groupby("cod_produc").cantidad.sum()
    ).fillna(0)
    assert forecast_pdf.forecast.sum() == pytest.approx(
        forecast_pdf.actual.sum(), rel=0.2
    )
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() < (
        naive_forecast - forecast_pdf.actual
    ).abs().sum()


def test_forecast_applies_exponential_smoothing_to_training_weeks_only(spark, tables):
    sales = [
        ("old", "2024-08-25", 8.0),
        ("old", "2024-08-26", 2.0),
        ("old", "2024-09-01 23:59", 2.0),
    ]
    sales += [
        ("old", "2024-08-30", invalid_quantity)
        for invalid_quantity in (nan, inf, -5.0, None)
    ]
    sales += [
        ("old", "2024-09-09", 900.0),
        ("old", "2024-09-30", 1.0),
        ("new", "2024-09-02", 1.0),
    ]
    data_dir = tables(
        venta01=[dict(zip(("cod_produc", "fecha", "cantidad"), sale)) for sale in sales]
    )
    smoothed_level = 0.5 * 4 + 0.25 * 8
    expected = [
        ("old", date(2024, 9, day), actual, smoothed_level)
        for day, actual in ((2, 0), (9, 900), (16, 0), (23, 0))
    ]
    assert (
        collect_sorted_rows(product_demand_forecast(spark, data_dir, smoothing=0.5))
        == expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, data_root, tmp_path, scale
):
    data_dir = str(data_root / scale)
    segments_df = account_segments(spark, data_dir, tmp_path)
    assert_matches_sql(
        segments_df.drop("segment"), data_dir, load_sql("account_activity")
    )
    assert collect_sorted_rows(
        SegmentModel.load(spark, tmp_path).assign(account_activity(spark, data_dir))
    ) == collect_sorted_rows(segments_df)

    accounts_pdf = segments_df.toPandas()
    log_features = np.log1p(accounts_pdf[list(FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(accounts_pdf.segment).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == accounts_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[accounts_pdf.index, accounts_pdf.segment - 1].sum()
        <= 0.4 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_accounts_with_identical_features_form_one_segment(spark, tables):
    data_dir = tables(
        vista_documento=[make_invoice(code, cod_cuenta=code) for code in "abc"]
    )
    assert collect_sorted_rows(account_segments(spark, data_dir)) == [
        (code, 1, 0, 61, 1) for code in "abc"
    ]
