"""Predict whether a call will be answered from its hour and day type.

Opening hours and lunch breaks cause step changes, so the model is a lookup table of answer rates with one slot
per hour and day type (day of week or holiday). Slots with few calls are smoothed toward their hour's overall rate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hour, weekday, when

from tillmart.functions.clock import in_date_range, midnight
from tillmart.functions.codes import was_answered, was_missed
from tillmart.plans.models.evaluation import evaluate_predictions
from tillmart.scratch import scratch_path
from tillmart.sinks import Table, Target, publish
from tillmart.sources import Source, Tables

TRAINING_CUTOFF = date(2024, 1, 1)

# Days of the week are 0 to 6; holidays are an eighth day type.
_HOLIDAY_DAY_INDEX = 7
_NUM_SLOTS = (_HOLIDAY_DAY_INDEX + 1) * 24
_PRIOR_PSEUDO_COUNT = 4


def fit_call_answer(
    spark: SparkSession, source: Source, path: Target, before: date = TRAINING_CUTOFF
) -> None:
    """Train on calls before the cutoff date and save every slot's answer rate to the table at ``path``."""
    call_counts = (
        _get_labeled_calls(Tables(spark, source), col("inicio") < midnight(before))
        .groupBy("slot")
        .agg(count("*").alias("calls"), count_if("answered").alias("answers"))
    )
    slots = (
        spark.range(_NUM_SLOTS, numPartitions=1)
        .toDF("slot")
        .join(call_counts, "slot", "left")
        .fillna(0)
    )
    hour_window = Window.partitionBy(col("slot") % 24)
    hourly_rate = (F.sum("answers").over(hour_window) + 1) / (
        F.sum("calls").over(hour_window) + 2
    )
    smoothed_rate = (col("answers") + hourly_rate * _PRIOR_PSEUDO_COUNT) / (
        col("calls") + _PRIOR_PSEUDO_COUNT
    )
    Table(spark, path).replace(slots.select("slot", smoothed_rate.alias("probability")))


def score_call_answer(
    spark: SparkSession,
    source: Source,
    model: Target,
    target: Target | None = None,
    start: date = TRAINING_CUTOFF,
    end: date | None = None,
) -> DataFrame:
    """Score calls from ``start`` up to the optional ``end`` with a saved model and log evaluation metrics."""
    calls = _get_labeled_calls(
        Tables(spark, source), in_date_range(col("inicio"), start, end)
    )
    scores = calls.join(Table(spark, model).read(), "slot").drop("slot")
    scores = publish(scores, target, "call-answer")
    evaluate_predictions(scores, "answered")
    return scores


def call_answer_model(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Train on calls before 2024 and predict the answer probability of each call from 2024 onward."""
    model_path = scratch_path(spark, "answer-model")
    fit_call_answer(spark, source, model_path)
    return score_call_answer(spark, source, model_path, target)


def _get_labeled_calls(tables: Tables, period_filter: Column) -> DataFrame:
    """Return the period's answered and missed calls with their ``answered`` label and ``slot``."""
    call_key = "atencion_telefonica_clave"
    date_key = "atencion_telefonica_fecha_clave"
    calls = tables.read(
        "fact_atencion_telefonica",
        call_key,
        date_key,
        "atencion_telefonica_estado",
        "inicio",
    )
    date_dim = tables.read("dim_fecha", "fecha_clave", "es_festivo").toDF(
        date_key, "es_festivo"
    )
    day_type = when(col("es_festivo"), _HOLIDAY_DAY_INDEX).otherwise(weekday("inicio"))
    return (
        calls.filter(period_filter & (was_answered() | was_missed()))
        .join(date_dim, date_key, "left")
        .select(
            call_key,
            was_answered().alias("answered"),
            (day_type * 24 + hour("inicio")).alias("slot"),
        )
    )
