"""Point-in-time (as-of) joins that avoid pairing each row with every earlier event."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillmart.operators.running import RunningAggregate, with_running_aggregates


def with_as_of_aggregates(
    df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    *,
    inclusive: bool,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add point-in-time aggregates over the events that match each row on ``join_keys``.

    ``before`` aggregates cover events up to the row's ``time_col`` (including ties if ``inclusive``),
    ``over_following_rows`` covers the remaining events, and ``over_group`` covers all of them. Aggregate values refer
    to columns of ``events_df``. Null keys never match, and null timestamps sort first.

    Rows and events are unioned into one timeline and scanned once, so the cost is that of a sort.
    """
    is_row = col("_is_row")
    value_cols = (agg.value.alias(f"_{name}") for name, agg in aggregates.items())
    events_df = events_df.dropna(subset=list(join_keys)).select(
        *join_keys, time_col, *value_cols, lit(False).alias("_is_row")
    )
    timeline_df = df.withColumn("_is_row", lit(True)).unionByName(
        events_df, allowMissingColumns=True
    )
    order_by = [col(time_col), is_row if inclusive else ~is_row]
    timeline_aggs = {
        name: replace(agg, value=col(f"_{name}")) for name, agg in aggregates.items()
    }
    return with_running_aggregates(
        timeline_df, join_keys, order_by, keep=is_row, **timeline_aggs
    ).select(*df.columns, *aggregates)
