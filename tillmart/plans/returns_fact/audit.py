"""Audit a load for join fan-out, unmatched rows and dropped rows, and their effect on its totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tillmart.functions.amounts import exact_sum, line_net, multiply_money
from tillmart.functions.clock import date_key
from tillmart.plans.returns_fact.rows import FactRowBuilder, left_join_fanout
from tillmart.plans.returns_fact.rules import CLOSED_PERIOD, LoadRules
from tillmart.plans.returns_fact.table import DATE_KEY, NET_VALUE_COLUMN, FactTable
from tillmart.scratch import materialize, releasing_scratch, scratch_path
from tillmart.sinks import Table, Target, publish
from tillmart.sources import Source, Tables
from tillmart.sources.schemas import get_schema

# The load's lookups in join order, each mapped to the column that holds its match count per line.
_LOOKUPS = {
    "tax": "tax_rows",
    "employee": "employees",
    "client": "clients",
    "product": "products",
}


@releasing_scratch()
def returns_load_audit(
    spark: SparkSession,
    source: Source,
    target: Target | None = None,
    rules: LoadRules = CLOSED_PERIOD,
) -> DataFrame:
    """Compute exact row counts for each load stage and append them, with ``as_of``, to the table at ``target``.

    ``unmatched`` counts input rows with no match, and ``added`` counts the extra rows from join fan-out.
    """
    rows_in, zero = col("copies"), lit(0)
    stages = [
        _build_stage_metrics(1, "lines", rows_out=rows_in, unmatched=zero, added=zero)
    ]
    for stage_no, (stage_name, count_col) in enumerate(_LOOKUPS.items(), start=2):
        match_count = col(count_col)
        rows_out = rows_in * (
            match_count if stage_name == "product" else left_join_fanout(count_col)
        )
        unmatched = when(match_count == 0, rows_in)
        added = rows_in * (left_join_fanout(count_col) - 1)
        stages.append(
            _build_stage_metrics(
                stage_no,
                stage_name,
                rows_out=rows_out,
                unmatched=unmatched,
                added=added,
            )
        )
        rows_in = rows_out

    lines = FactRowBuilder(Tables(spark, source), rules).match_counts()
    counts = lines.agg(array(*stages).alias("stages")).select(
        lit(rules.as_of).alias("as_of"), inline("stages")
    )
    with Table(spark, target or scratch_path(spark, "load-audit")).change() as change:
        change.add(counts)
    return change.added().drop("as_of")


def returns_load_quarantine(
    spark: SparkSession,
    source: Source,
    target: Target | None = None,
    rules: LoadRules = CLOSED_PERIOD,
) -> DataFrame:
    """Report the return lines that a load drops or leaves incomplete, with one row per line and reason.

    Dropped lines are written with their source columns to the quarantine table at ``target``.
    """
    lines = FactRowBuilder(Tables(spark, source), rules).lines_with_matches()
    source_cols = get_schema("vista_documento_detalle").names
    account_id = col("identificacion_cuenta")
    is_dropped = col("products") == 0
    checks = array(
        _flag_violation("unknown_product", is_dropped, col("cod_producto")),
        _flag_violation(
            "unknown_employee", col("employees") == 0, col("identificacion_empleado")
        ),
        _flag_violation("no_account_id", account_id.isNull(), account_id),
        _flag_violation(
            "unknown_client", account_id.isNotNull() & (col("clients") == 0), account_id
        ),
        _flag_violation(
            "missing_amount", line_net().isNull(), lit(None).cast("string")
        ),
    )
    violations = lines.select(
        *source_cols, is_dropped.alias("dropped"), inline(checks)
    ).dropna(subset="reason")
    violations = materialize(violations.distinct(), "load-findings")

    publish(
        violations.filter(col("reason") == "unknown_product").select(*source_cols),
        target,
        "quarantine",
    )
    return violations.select(
        "cod_documento_detalle", "reason", "cod_documento", "raw_value", "dropped"
    )


def returns_fact_reconciliation(
    spark: SparkSession,
    source: Source,
    rules: LoadRules = CLOSED_PERIOD,
    fact: FactTable | None = None,
) -> DataFrame:
    """Reconcile daily net value between the source and the fact table, accounting for dropped lines and fan-out.

    For the rows that a load produces, ``fact_net`` equals ``source_net - dropped_net + multiplied_net``. If ``fact``
    is given, its stored rows in the load window are totalled instead, including days no longer in the source.
    A day that violates the equation then has stale or duplicated rows.
    """
    fanout = col("copies") * col("products")
    net = col("net")
    for count_col in ("tax_rows", "employees", "clients"):
        fanout *= left_join_fanout(count_col)
    daily_totals = (
        FactRowBuilder(Tables(spark, source), rules)
        .match_counts()
        .groupBy(date_key("fecha_documento").alias("fecha_clave"))
        .agg(
            count("*").alias("source_lines"),
            exact_sum(net).alias("source_net"),
            F.sum(fanout).alias("fact_rows"),
            exact_sum(multiply_money(net, fanout)).alias("fact_net"),
            exact_sum(when(fanout == 0, net)).alias("dropped_net"),
            exact_sum(when(fanout > 1, multiply_money(net, fanout - 1))).alias(
                "multiplied_net"
            ),
        )
    )
    if fact is None:
        return daily_totals
    fact_by_day = fact.read_window(rules).groupBy(col(DATE_KEY).alias("fecha_clave"))
    fact_totals = fact_by_day.agg(
        count("*").alias("fact_rows"),
        exact_sum(col(NET_VALUE_COLUMN)).alias("fact_net"),
    )
    joined = daily_totals.drop("fact_rows", "fact_net").join(
        fact_totals, "fecha_clave", "full"
    )
    return joined.select(
        *(
            coalesce(name, lit(0).cast(dtype)).alias(name)
            for name, dtype in daily_totals.dtypes
        )
    )


def _build_stage_metrics(
    stage_no: int, stage_name: str, **line_metrics: Column
) -> Column:
    totals = (
        coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in line_metrics.items()
    )
    return struct(
        lit(stage_no).alias("stage_no"), lit(stage_name).alias("stage"), *totals
    )


def _flag_violation(reason: str, condition: Column, raw_value: Column) -> Column:
    return when(
        condition, struct(lit(reason).alias("reason"), raw_value.alias("raw_value"))
    )
