"""Streaming jobs that load the returns fact table and aggregate return totals."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DecimalType

from tillmart.functions.amounts import MONEY, exact_sum, line_net
from tillmart.functions.codes import RETURN_TYPE, has_type
from tillmart.plans.returns_fact.rows import FactRowBuilder
from tillmart.plans.returns_fact.rules import LoadRules
from tillmart.plans.returns_fact.table import FactTable
from tillmart.scratch import ScratchDirectory
from tillmart.sinks import Table, Target
from tillmart.sources import Source, Tables
from tillmart.sources.schemas import LONG, TEXT, TIMESTAMP_NTZ, columns
from tillmart.streaming.runner import MicroBatch, start, start_upsert_stream

TOTALS_SCHEMA = columns(
    cod_documento=TEXT,
    fecha_documento=TIMESTAMP_NTZ,
    return_lines=LONG,
    net_total=DecimalType(38, 8),
)

_LINE_KEY = "cod_documento_detalle"


def start_returns_fact_stream(
    lines_df: DataFrame,
    source: Source,
    target: Target,
    rules: LoadRules | None = None,
    trigger_interval: str | None = None,
    rows_per_bucket: int = 100_000,
) -> StreamingQuery:
    """Build fact rows from each micro-batch of document lines and append them to the fact table at ``target``.

    The other tables in ``source`` are static. They are read once at startup and stored in buckets of about
    ``rows_per_bucket`` rows. For tables larger than the batch, only the buckets referenced by its lines are read.
    """
    tables, rules = Tables(lines_df.sparkSession, source), rules or LoadRules()
    build_fact_rows = FactRowBuilder(tables, rules).batch_builder(rows_per_bucket)
    fact_table = FactTable(tables.spark, target)

    def load_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(fact_table):
            fact_table.append_load(
                build_fact_rows(
                    batch.rows, ScratchDirectory(tables.spark, "arrived-lines")
                ),
                rules.as_of,
                marks=batch.marks,
            )

    return start(lines_df, target, load_batch, trigger_interval)


def get_return_totals_table(spark: SparkSession, path: Target) -> Table:
    return Table(spark, path, schema=TOTALS_SCHEMA, keys=["cod_documento"])


def start_return_totals_stream(
    headers_df: DataFrame,
    lines_df: DataFrame,
    target: Target,
    trigger_interval: str | None = None,
    max_buffered_lines: int = 256,
    num_buckets: int = 4096,
) -> StreamingQuery:
    """Maintain the line count and net total of each return, whether its header or its lines arrive first.

    A stream-stream join would keep every line in state, so the streams are unioned and aggregated by document.
    A document is emitted once its header has arrived. State stores only the ID of each return line and, for other
    documents, only a non-return flag once the header has arrived. This filtering costs one Python call per bucket
    in each batch; ``max_buffered_lines=0`` disables it and keeps the IDs of all lines in state instead.

    Size ``num_buckets`` for at most about 10,000 documents per bucket, and do not change it for an existing target.
    """
    is_return = coalesce(has_type(RETURN_TYPE), lit(False)).alias("is_return")
    # Cast header dates and line net amounts to strings so pandas cannot shift or round them.
    header_events_df = headers_df.select(
        "cod_documento", col("fecha_documento").cast("string").alias("value"), is_return
    )
    line_events_df = lines_df.select(
        "cod_documento", _LINE_KEY, line_net().cast("string").alias("value")
    )
    events_df = line_events_df.withColumn("is_return", lit(True)).unionByName(
        header_events_df, allowMissingColumns=True
    )
    events_df = (
        _filter_return_events(events_df, max_buffered_lines, num_buckets)
        if max_buffered_lines
        else events_df.where("is_return")
    )
    is_header = col(_LINE_KEY).isNull()
    value = col("value")
    document_date = when(is_header, value).cast(TIMESTAMP_NTZ)
    net_amount = when(~is_header, value).cast(MONEY)
    totals_df = (
        events_df.select(
            "cod_documento",
            _LINE_KEY,
            document_date.alias("fecha_documento"),
            net_amount.alias("net"),
        )
        .dropDuplicates(["cod_documento", _LINE_KEY])
        .groupBy("cod_documento")
        .agg(
            F.max("fecha_documento").alias("fecha_documento"),
            count_if(~is_header).alias("return_lines"),
            exact_sum(col("net")).alias("net_total"),
            bool_or(is_header).alias("has_header"),
        )
        .where("has_header")
        .drop("has_header")
    )
    return start_upsert_stream(
        totals_df,
        get_return_totals_table(headers_df.sparkSession, target),
        target,
        trigger_interval,
    )


def _filter_return_events(
    events_df: DataFrame, max_buffered_lines: int, num_buckets: int
) -> DataFrame:
    """Buffer each document's lines until its header arrives, then emit them for returns and drop them otherwise.

    A buffer exceeding ``max_buffered_lines`` is flushed early to keep state small; this does not affect the totals.
    A Python call costs as much as processing hundreds of rows, so documents in a hash bucket share one call and its state.
    """
    output_columns = ["cod_documento", _LINE_KEY, "value"]

    def filter_bucket(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        is_return_by_document, buffers = (
            (dict(zip(*json.loads(payload))) for payload in state.get)
            if state.exists
            else ({}, {})
        )
        for pdf in pdf_iter:
            document_ids, line_ids, values, return_flags = (
                pdf[name].tolist() for name in (*output_columns, "is_return")
            )
            for document_id, line_id, value, is_return in zip(
                document_ids, line_ids, values, return_flags
            ):
                buffers.setdefault(document_id, {})[line_id] = value
                if line_id is None:
                    is_return_by_document[document_id] = is_return
            output_rows = []
            for document_id in dict.fromkeys(document_ids):
                is_return = is_return_by_document.get(document_id)
                if is_return is False:
                    del buffers[document_id]
                elif is_return or len(buffers[document_id]) > max_buffered_lines:
                    output_rows += [
                        (document_id, *event)
                        for event in buffers.pop(document_id).items()
                    ]
            if output_rows:
                yield pd.DataFrame(output_rows, columns=output_columns)
        # Serialize keys and values as separate lists, because a JSON object would convert a null key to a string.
        state.update(
            tuple(
                json.dumps([list(mapping), list(mapping.values())])
                for mapping in (is_return_by_document, buffers)
            )
        )

    state_schema = "is_return string, held string"
    grouped_events = events_df.withColumn(
        "bucket", pmod(xxhash64("cod_documento"), lit(num_buckets))
    ).groupBy("bucket")
    return grouped_events.applyInPandasWithState(
        filter_bucket,
        events_df[output_columns].schema,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
