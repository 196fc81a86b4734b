"""Reports on call service levels and phone line capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    hour,
    lit,
    sequence,
    stack,
    struct,
    try_divide,
    when,
)

from tillmart.functions.clock import midnight, seconds_interval
from tillmart.functions.codes import was_answered, was_missed
from tillmart.operators.as_of import with_as_of_aggregates
from tillmart.operators.quantiles import quantile, with_positions
from tillmart.operators.running import (
    over_following_rows,
    before,
    with_running_aggregates,
)
from tillmart.sources import Source, Tables

CALLS_TABLE = "fact_atencion_telefonica"


def calls_service_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the answer rate, mean wait and exact 90th percentile wait by weekday, holiday flag and hour."""
    tables = Tables(spark, source)
    date_dim = tables.read(
        "dim_fecha", "fecha_clave", "dia_semana", "es_festivo"
    ).dropna()
    group_keys = ["dia_semana", "es_festivo", "hour_of_day"]
    counts_by_wait = (
        tables.read(
            CALLS_TABLE,
            "atencion_telefonica_fecha_clave",
            "atencion_telefonica_estado",
            "inicio",
            "espera_seg",
        )
        .dropna(subset="inicio")
        .join(date_dim, col("atencion_telefonica_fecha_clave") == col("fecha_clave"))
        .withColumn("hour_of_day", hour("inicio"))
        .withColumn(
            "wait", when(was_answered() & (col("espera_seg") >= 0), col("espera_seg"))
        )
        .groupBy(*group_keys, "wait")
        .agg(
            count("*").alias("calls"),
            count_if(was_answered()).alias("answered"),
            count("wait").alias("timed"),
        )
    )
    return (
        with_positions(counts_by_wait, group_keys, "wait", col("timed"))
        .groupBy(*group_keys)
        .agg(
            F.sum("calls").alias("calls"),
            (F.sum("answered") / F.sum("calls")).alias("answer_rate"),
            try_divide(
                F.sum(col("wait").cast("double") * col("timed")), F.sum("timed")
            ).alias("mean_wait"),
            quantile("wait", 90).alias("p90_wait"),
        )
    )


def missed_call_recovery(
    spark: SparkSession, source: Source, hours: int = 24
) -> DataFrame:
    """For each missed call, return the caller's next answered call within ``hours``, if any, and the delay."""
    call_key = "atencion_telefonica_clave"
    start_time = col("inicio")
    calls = (
        Tables(spark, source)
        .read(CALLS_TABLE, call_key, "atencion_telefonica_estado", "telefono", "inicio")
        .dropna()
    )
    missed = calls.filter(was_missed()).select(call_key, "telefono", start_time)
    answered = calls.filter(was_answered())
    next_answer = over_following_rows(F.min, struct(start_time, call_key))
    with_next_answer = with_as_of_aggregates(
        missed, answered, ["telefono"], "inicio", inclusive=True, answer=next_answer
    )
    delay = col("answer.inicio") - start_time
    is_recovered = delay <= seconds_interval(hours * 3600)
    return with_next_answer.select(
        call_key,
        when(is_recovered, col("answer")[call_key]).alias("recovered_by"),
        when(is_recovered, delay.cast("long")).alias("seconds_to_recovery"),
    )


def calls_peak_concurrency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each day's peak number of concurrent calls and the time it was first reached.

    Uses a sweep line: call starts count as +1 and ends as -1. Their running sum is the number of active calls
    between consecutive events, and each such interval counts towards every day it overlaps.
    """
    start_time = col("inicio")
    event_time = col("moment")
    prev_event_time = col("since")
    duration = sum(
        greatest(col(column).cast("long"), lit(0))
        for column in ("espera_seg", "duracion_seg")
    )
    deltas = (
        Tables(spark, source)
        .read(CALLS_TABLE, "inicio", "espera_seg", "duracion_seg")
        .filter(start_time.isNotNull() & (duration > 0))
        .select(
            stack(
                lit(2),
                start_time,
                lit(1),
                start_time + seconds_interval(duration),
                lit(-1),
            ).alias("moment", "change")
        )
        .groupBy(event_time)
        .agg(F.sum("change").alias("change"))
    )
    intervals = with_running_aggregates(
        deltas,
        [],
        [event_time],
        since=before(F.max, event_time),
        lines=before(F.sum, col("change")),
    )
    inclusive_end = event_time - expr("INTERVAL 1 MICROSECOND")
    peak = F.min(
        struct(
            -col("lines"),
            greatest(prev_event_time, midnight(col("call_day"))).alias("at"),
        )
    )
    return (
        intervals.filter("lines > 0")
        .withColumn(
            "days_on",
            explode(sequence(lit(0), datediff(inclusive_end, prev_event_time))),
        )
        .withColumn("call_day", date_add(prev_event_time, "days_on"))
        .groupBy("call_day")
        .agg(F.max("lines").alias("peak_calls"), peak["at"].alias("peak_at"))
    )
