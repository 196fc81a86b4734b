"""Predict which invoices will have a return within 30 days, using logistic regression on invoice-level features."""

from __future__ import annotations

import os
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    log1p,
    try_divide,
    when,
)

from tillmart.functions.clock import in_date_range, midnight, seconds_interval
from tillmart.functions.codes import payment_label
from tillmart.functions.keys import canonical
from tillmart.plans.documents.invoices import find_first_returns
from tillmart.plans.documents.reading import read_invoices, read_deduplicated_lines
from tillmart.plans.models.evaluation import evaluate_predictions
from tillmart.scratch import scratch_path, temporary_scratch
from tillmart.sinks import Target, publish
from tillmart.sources import Source, Tables

RETURN_WINDOW_DAYS = 30
TRAINING_CUTOFF = date(2024, 5, 1)
SCORE_FROM = date(2024, 6, 1)
SCORE_BEFORE = date(2024, 9, 1)

_FEATURES = ["store", "payment", "has_lines", "log_lines", "log_value", "discount"]


def fit_return_risk(
    spark: SparkSession, source: Source, path: Target, before: date = TRAINING_CUTOFF
) -> None:
    """Train on invoices dated before the cutoff and save the model to ``path``, which must not already exist.

    Labels use data up to 30 days past the cutoff, so only invoices after that can be scored without leakage.
    """
    examples = _build_labeled_examples(
        Tables(spark, source), col("fecha_documento") < midnight(before)
    )
    examples = examples.select(
        *_FEATURES, col("returned").cast("double").alias("label")
    )
    # Add one featureless example per class as a weak prior, so the fit is well defined even on a short history.
    prior = spark.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=1024)
    pipeline = Pipeline(stages=[hasher, LogisticRegression(regParam=0.01, tol=1e-4)])
    with temporary_scratch(spark, "risk-examples") as scratch:
        model = pipeline.fit(
            scratch.keep(examples.unionByName(prior, allowMissingColumns=True))
        )
    model.save(os.fspath(path))


def score_return_risk(
    spark: SparkSession,
    source: Source,
    model: Target,
    target: Target | None = None,
    start: date = SCORE_FROM,
    end: date = SCORE_BEFORE,
) -> DataFrame:
    """Score invoices from ``start`` up to ``end`` with a saved model and log evaluation metrics."""
    examples = _build_labeled_examples(
        Tables(spark, source), in_date_range(col("fecha_documento"), start, end)
    )
    probability = vector_to_array(col("probability"))[1].alias("probability")
    scores = PipelineModel.load(os.fspath(model)).transform(examples)
    scores = publish(
        scores.select("cod_documento", "returned", probability), target, "return-risk"
    )
    evaluate_predictions(scores, "returned")
    return scores


def return_risk_model(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Train the model and predict return risk for the held-out invoices from June through August 2024."""
    model_path = scratch_path(spark, "risk-model")
    fit_return_risk(spark, source, model_path)
    return score_return_risk(spark, source, model_path, target)


def _build_labeled_examples(tables: Tables, period_filter: Column) -> DataFrame:
    """Return the period's invoices with their features and ``returned`` label."""
    headers = read_invoices(
        tables, "fecha_documento", "cod_almacen", "forma_pago"
    ).filter(period_filter)
    amount_cols = ("cantidad", "precio_lista_unidad", "descuento_unidad")
    units, price, discount = (col(name).cast("double") for name in amount_cols)
    line_features = (
        read_deduplicated_lines(tables, headers.select("cod_documento"), *amount_cols)
        .groupBy("cod_documento")
        .agg(
            log(count("*")).alias("log_lines"),
            log1p(F.sum(F.abs(units * price))).alias("log_value"),
            avg(when(discount.between(0, price), try_divide(discount, price))).alias(
                "discount"
            ),
        )
    )
    first_returns = find_first_returns(
        tables, headers.select("cod_documento", "fecha_documento")
    )
    in_window = col("returned_at") <= col("fecha_documento") + seconds_interval(
        RETURN_WINDOW_DAYS * 24 * 3600
    )
    return (
        headers.join(line_features, "cod_documento", "left")
        .join(first_returns.drop("fecha_documento"), "cod_documento", "left")
        .select(
            *line_features.columns,
            coalesce(in_window, lit(False)).alias("returned"),
            col("log_lines").isNotNull().alias("has_lines"),
            canonical("cod_almacen").alias("store"),
            payment_label().alias("payment"),
        )
    )
