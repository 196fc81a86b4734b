"""Helpers for reading file streams and writing each micro-batch to a table exactly once."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillmart.errors import ConfigurationError
from tillmart.files import Location
from tillmart.operators.columns import require_columns
from tillmart.scratch import releasing_scratch
from tillmart.session import JOIN_DEFAULTS, temporary_defaults
from tillmart.sinks import Table, Target
from tillmart.sources.schemas import get_schema

# Maps a timestamp to an integer partition key: ``date_key``, or ``month_key`` when daily volume is low.
PeriodFunction = Callable[[Column], Column]

# Without a watermark, state grows with the number of keys, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check guards against a watermark dropping rows between stateful operators. No stream here uses a watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose ``marks`` (query ID and batch ID) are committed with its rows to detect replays."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> dict:
        return {"stream": self.stream_id, "batch": self.number}

    def is_new_to(self, table: Table) -> bool:
        if table.marks.get("stream", self.stream_id) != self.stream_id:
            raise ConfigurationError(
                "The table was filled under another checkpoint; this one would double its rows"
            )
        return self.number > table.marks.get("batch", -1)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str | os.PathLike,
    table_name: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of the given input table."""
    schema = get_schema(table_name)
    require_columns(
        Location(spark, input_dir).parquet_columns() or schema.names,
        schema.names,
        os.fspath(input_dir),
    )
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(os.fspath(input_dir))
    )


def start(
    stream_df: DataFrame,
    target: Target,
    batch_handler: Callable[[MicroBatch], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``batch_handler`` for each micro-batch.

    The query runs every ``trigger_interval`` (e.g. ``"1 minute"``) or, if unset, processes the available input and stops.
    The checkpoint is stored under ``target`` to keep the table and its stream's progress together.
    """

    @releasing_scratch()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(
            MicroBatch(
                batch_df,
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            )
        )

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with temporary_defaults(
        stream_df.sparkSession, JOIN_DEFAULTS | _STATE_STORE_DEFAULTS
    ):
        return writer.start(checkpointLocation=f"{os.fspath(target)}/_checkpoint")


def start_upsert_stream(
    updates_df: DataFrame, table: Table, target: Target, trigger_interval: str | None
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""

    def upsert_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            table.upsert(batch.rows, marks=batch.marks)
        else:
            # The batch is already committed, but it must still be evaluated for Spark to rebuild its state.
            batch.rows.write.save(format="noop", mode="append")

    return start(
        updates_df, target, upsert_batch, trigger_interval, output_mode="update"
    )
