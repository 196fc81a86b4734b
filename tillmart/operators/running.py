"""Running sums, minima and maxima over ordered groups of any size.

A window function processes a whole group in one task, which is fine except for hot groups. Those are
range-partitioned into slices of consecutive rows, with boundaries sampled from the data. Each slice emits an extra
summary row holding its partial aggregates. A group's summary rows are shuffled together, combined, and sent back
to their slices. Each slice is then scanned independently, using its summary row as the initial value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tillmart.operators.skew import find_hot_keys, get_num_salt_buckets
from tillmart.scratch import materialize

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over a window frame. The sum of an empty frame is 0."""

    aggregate: Aggregate
    value: Column
    span: Literal["before", "after", "overall"]


def before(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate ``value`` over the preceding rows in the group."""
    return RunningAggregate(aggregate, value, "before")


def over_following_rows(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate ``value`` over the following rows in the group."""
    return RunningAggregate(aggregate, value, "after")


def over_group(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate ``value`` over the whole group, including the current row."""
    return RunningAggregate(aggregate, value, "overall")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    *,
    keep: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate. The input is eagerly materialized in the scratch directory.

    ``order_by`` is ascending, and ties are broken arbitrarily. If ``keys`` is empty, all rows form one
    group. Rows that fail the ``keep`` predicate contribute to the aggregates but are not returned.
    """
    keep = lit(True) if keep is None else keep
    # The materialized row ID lets exact duplicates be split across slices, deterministically across retries.
    helper_columns = {
        "_group": xxhash64(lit(0), *keys),
        "_row": monotonically_increasing_id(),
    }
    materialized = materialize(rows.withColumns(helper_columns), "running")
    keys = ["_group", *keys]
    hot_keys = find_hot_keys(materialized, "_group")
    is_hot = col("_group").isin(list(hot_keys))

    group_window = Window.partitionBy(*keys)
    window_columns = {
        name: spec.aggregate(spec.value).over(
            _window_frame(group_window, order_by, spec.span)
        )
        for name, spec in aggregates.items()
    }
    result = materialized.filter(~is_hot).withColumns(window_columns)
    sum_columns = {
        name: coalesce(name, lit(0))
        for name, spec in aggregates.items()
        if spec.aggregate is F.sum
    }
    if hot_keys:
        num_slices = get_num_salt_buckets(rows.sparkSession, sum(hot_keys.values()))
        hot_result = _scan_slices(
            materialized.filter(is_hot),
            num_slices,
            keys,
            [*order_by, col("_row")],
            aggregates,
        )
        # Cast back to the original type: summing partial sums widens decimal precision but preserves the scale.
        hot_result = hot_result.withColumns(
            {name: col(name).cast(result.schema[name].dataType) for name in sum_columns}
        )
        result = result.union(hot_result.select(*result.columns))

    return result.filter(keep).withColumns(sum_columns).drop(*helper_columns)


def _scan_slices(
    rows: DataFrame,
    num_slices: int,
    keys: list[str],
    order_by: list[Column],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute running aggregates for hot groups with a parallel prefix scan over range-partitioned slices.

    The three window passes form a single plan with no branches, so they all see the same slice boundaries.
    Values are only combined by the aggregate functions, as ``+`` on high-precision decimals loses a digit of scale.
    """
    sliced = rows.repartitionByRange(num_slices, *keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    is_summary = col("_is_envoy")
    slice_window = Window.partitionBy("_slice", *keys)
    summary_window = Window.partitionBy("_venue", is_summary, *keys)

    partial_columns = {"_sends_envoy": col("_row") == F.min("_row").over(slice_window)}
    carry_columns, result_columns = {}, {}
    for name, spec in aggregates.items():
        aggregate = spec.aggregate
        value = spec.value
        span = spec.span
        carry_name = f"_{name}_carried"
        summary_value = when(is_summary, col(carry_name))
        partial_columns[carry_name] = aggregate(value).over(slice_window)
        carry_columns[carry_name] = aggregate(summary_value).over(
            _window_frame(summary_window, [col("_slice")], span)
        )
        input_value = (
            summary_value if span == "overall" else summary_value.otherwise(value)
        )
        result_columns[name] = aggregate(input_value).over(
            _window_frame(slice_window, order_by, span, is_summary.desc())
        )

    summary_flags = when(col("_sends_envoy"), lit([False, True])).otherwise(
        lit([False])
    )
    with_summaries = (
        sliced.repartitionById(num_slices, "_slice")
        .withColumns(partial_columns)
        .withColumn("_is_envoy", explode(summary_flags))
    )
    # Partition by ID so each slice gets its own task; with hash partitioning, slices would collide and be coalesced.
    partition_id = (
        when(is_summary, pmod("_group", lit(num_slices)))
        .otherwise(col("_slice"))
        .cast("int")
    )
    with_carry = (
        with_summaries.withColumn("_venue", partition_id)
        .repartitionById(num_slices, "_venue")
        .withColumns(carry_columns)
    )
    return (
        with_carry.repartitionById(num_slices, "_slice")
        .withColumns(result_columns)
        .filter(~is_summary)
    )


def _window_frame(
    window: WindowSpec,
    order_by: Sequence[Column],
    span: str,
    *leading_sort_keys: Column,
) -> WindowSpec:
    if span == "overall":
        return window
    # Reverse the sort order for following rows, because an UNBOUNDED FOLLOWING frame takes quadratic time.
    sort_keys = order_by if span == "before" else [column.desc() for column in order_by]
    return window.orderBy(*leading_sort_keys, *sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
