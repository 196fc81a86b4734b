"""Streaming jobs that count phone calls per hour and sessionize them into episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    minute,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tillmart.functions.clock import date_key, hour_start, seconds_interval
from tillmart.functions.codes import was_answered, was_missed
from tillmart.operators.columns import collect_calendar_keys
from tillmart.sinks import Table, Target
from tillmart.sources.schemas import FLAG, LONG, TEXT, TIMESTAMP_NTZ, columns
from tillmart.streaming.runner import (
    MicroBatch,
    PeriodFunction,
    start,
    start_upsert_stream,
)

HOURLY_SCHEMA = columns(
    hour_start=TIMESTAMP_NTZ, calls=LONG, contestadas=LONG, no_contestadas=LONG
)
EPISODE_SCHEMA = columns(
    telefono=TEXT,
    first_call_at=TIMESTAMP_NTZ,
    last_call_at=TIMESTAMP_NTZ,
    attempts=LONG,
    answered=FLAG,
    period=LONG,
)

EPISODE_GAP_MINUTES = 30

# An episode's partition value encodes its first period in the leading digits and its last in the final eight.
_PERIOD_ENCODING_BASE = 10**8


def get_hourly_calls_table(spark: SparkSession, path: Target) -> Table:
    return Table(spark, path, schema=HOURLY_SCHEMA, keys=["hour_start"])


def start_hourly_calls_stream(
    calls: DataFrame, target: Target, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts total, answered and missed call counts per hour. The state is one row per hour."""
    hourly_counts = (
        calls.dropna(subset="inicio")
        .groupBy(hour_start(col("inicio")).alias("hour_start"))
        .agg(
            count("*").alias("calls"),
            count_if(was_answered()).alias("contestadas"),
            count_if(was_missed()).alias("no_contestadas"),
        )
    )
    return start_upsert_stream(
        hourly_counts,
        get_hourly_calls_table(calls.sparkSession, target),
        target,
        trigger_interval,
    )


def get_episode_table(spark: SparkSession, path: Target) -> Table:
    return Table(spark, path, schema=EPISODE_SCHEMA, partition_by="period")


def start_call_episodes_stream(
    calls: DataFrame,
    target: Target,
    trigger_interval: str | None = None,
    period_fn: PeriodFunction = date_key,
) -> StreamingQuery:
    """Start a stream that sessionizes each phone number's calls into episodes with gaps of less than 30 minutes.

    The target table holds the state. Each micro-batch rewrites the partitions within the session gap of its calls,
    so a late call that bridges two episodes merges them into one.
    """
    episode_table = get_episode_table(calls.sparkSession, target)
    started_at = col("inicio")
    gap = seconds_interval(EPISODE_GAP_MINUTES * 60)
    partition_value = period_fn(col("first_call_at")).cast(
        "long"
    ) * _PERIOD_ENCODING_BASE + period_fn(col("last_call_at"))

    def merge_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(episode_table):
            return
        affected_periods = collect_calendar_keys(
            batch.rows,
            explode(array(period_fn(started_at - gap), period_fn(started_at + gap))),
        )
        partitions = [
            partition
            for partition in episode_table.partitions
            if _covers_any_period(partition, affected_periods)
        ]
        partial_episodes = (
            episode_table.read_partitions(partitions)
            .drop("period")
            .unionByName(_pieces(batch.rows))
        )
        merged = (
            _merge_adjacent_episodes(partial_episodes)
            .withColumn("period", partition_value)
            .hint("rebalance", "period")
        )
        episode_table.replace_partitions(partitions, merged, marks=batch.marks)

    valid_calls = calls.dropna(subset=["telefono", "inicio"])
    return start(
        valid_calls.select("telefono", started_at, was_answered().alias("answered")),
        target,
        merge_batch,
        trigger_interval,
    )


def _covers_any_period(partition: int, periods: list[int]) -> bool:
    first, last = divmod(partition, _PERIOD_ENCODING_BASE)
    return any(first <= period <= last for period in periods)


def _pieces(calls: DataFrame) -> DataFrame:
    """Pre-aggregate calls into partial episodes by phone number and half-hour bucket.

    Calls in one bucket always belong to the same episode, so even a hot key yields at most 48 rows per day.
    """
    started_at = col("inicio")
    single_call_episodes = calls.withColumns(
        {"first_call_at": started_at, "last_call_at": started_at, "attempts": lit(1)}
    )
    return _aggregate_episodes(
        single_call_episodes,
        struct(hour_start(started_at), floor(minute(started_at) / EPISODE_GAP_MINUTES)),
    )


def _merge_adjacent_episodes(partial_episodes: DataFrame) -> DataFrame:
    """Merge each phone number's partial episodes that overlap or are less than the session gap apart."""
    window = Window.partitionBy("telefono").orderBy("first_call_at")
    previous_call_at = F.max("last_call_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = col("first_call_at") >= previous_call_at + seconds_interval(
        EPISODE_GAP_MINUTES * 60
    )
    return _aggregate_episodes(
        partial_episodes.withColumn("opens", is_new_episode),
        count_if("opens").over(window),
    )


def _aggregate_episodes(partial_episodes: DataFrame, episode_key: Column) -> DataFrame:
    return (
        partial_episodes.withColumn("episode", episode_key)
        .groupBy("telefono", "episode")
        .agg(
            F.min("first_call_at").alias("first_call_at"),
            F.max("last_call_at").alias("last_call_at"),
            F.sum("attempts").alias("attempts"),
            bool_or("answered").alias("answered"),
        )
        .drop("episode")
    )
