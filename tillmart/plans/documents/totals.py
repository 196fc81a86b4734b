"""Returns aggregated by month, product, employee and account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    dayofmonth,
    desc,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillmart.functions import codes
from tillmart.functions.amounts import MONEY, QUANTITY, exact_sum, line_net, line_total
from tillmart.functions.clock import month_start
from tillmart.functions.keys import canonical
from tillmart.operators.quantiles import median, with_positions
from tillmart.operators.ranking import top_k_per_group, with_rank
from tillmart.plans.documents.reading import (
    NET_COLUMNS,
    read_deduplicated_lines,
    returns,
    read_returns_and_invoices,
    with_net_value,
)
from tillmart.sources import Source, Tables

# 2^14 registers give a standard error of 0.8% in a sketch of at most 16 KB.
_SKETCH_PRECISION_BITS = 14


def returns_monthly_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up returns by company, month and payment type, with subtotals and a grand total."""
    tables = Tables(spark, source)
    headers = returns(tables, "cod_almacen", "forma_pago", "fecha_documento").dropna(
        subset="fecha_documento"
    )
    headers = headers.select(
        "cod_documento",
        codes.company_key().alias("empresa_clave"),
        month_start("fecha_documento").alias("month_start"),
        codes.payment_label().alias("tipo"),
    )
    levels = ["empresa_clave", "month_start", "tipo"]
    # Pre-aggregate to keep the rollup small. Each document is in one group at this grain, so counts are additive.
    base_totals = (
        read_deduplicated_lines(tables, headers, *NET_COLUMNS)
        .groupBy(*levels)
        .agg(
            count_distinct("cod_documento").alias("documents"),
            count("*").alias("return_lines"),
            exact_sum(line_total(col("precio_bruto_unidad"))).alias("gross_total"),
            exact_sum(line_total(col("iva_unidad"))).alias("iva_total"),
        )
    )
    measures = base_totals.columns[len(levels) :]
    depth = (len(levels) - bit_count(grouping_id())).alias("depth")
    rolled_up = base_totals.rollup(*levels).agg(
        depth, *(F.sum(name).alias(name) for name in measures)
    )
    return rolled_up.dropna(subset="documents").select("depth", *levels, *measures)


def top_returned_products_by_month(
    spark: SparkSession, source: Source, k: int = 5
) -> DataFrame:
    """Find the top ``k`` products per month by returned net value."""
    tables = Tables(spark, source)
    dated_returns = returns(tables, "fecha_documento").dropna()
    headers = dated_returns.select(
        "cod_documento", month_start("fecha_documento").alias("month_start")
    )
    totals = (
        read_deduplicated_lines(tables, headers, "cod_producto", *NET_COLUMNS)
        .dropna(subset="cod_producto")
        .groupBy("month_start", "cod_producto")
        .agg(count("*").alias("return_lines"), exact_sum(line_net()).alias("net_total"))
    )
    product_names = (
        tables.read("dim_producto")
        .groupBy(canonical("producto_clave_alterna").alias("cod_producto"))
        .agg(min_by("producto_nombre", "producto_clave").alias("producto_nombre"))
    )
    return (
        top_k_per_group(totals, ["month_start"], [desc("net_total"), "cod_producto"], k)
        .join(product_names, "cod_producto", "left")
        .select(
            "month_start",
            "place",
            "cod_producto",
            "producto_nombre",
            "return_lines",
            "net_total",
        )
    )


def product_return_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's ratio of returned to invoiced units and count the distinct accounts that returned it."""
    tables = Tables(spark, source)
    is_return = col("is_return")
    quantity = col("cantidad")
    returning_account = when(is_return, col("cod_cuenta"))
    headers = read_returns_and_invoices(tables, "cod_cuenta").withColumn(
        "cod_cuenta", returning_account
    )
    invoiced = col("invoiced")
    returned = col("returned")
    rate = when(invoiced > 0, returned.cast("double") / invoiced.cast("double"))
    return (
        read_deduplicated_lines(tables, headers, "cod_producto", "cantidad")
        .dropna(subset="cod_producto")
        .groupBy("cod_producto")
        .agg(
            exact_sum(when(~is_return, quantity), QUANTITY).alias("invoiced"),
            exact_sum(when(is_return, quantity), QUANTITY).alias("returned"),
            count_distinct("cod_cuenta").alias("returning_accounts"),
        )
        .select(
            "cod_producto",
            invoiced,
            returned,
            rate.alias("return_rate"),
            "returning_accounts",
        )
    )


def employee_returns_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank employees by the net value of returns handled, with document count, voided share and median value."""
    tables = Tables(spark, source)
    net_value = coalesce("net", lit(0).cast(MONEY))
    value_counts = (
        with_net_value(tables, returns(tables, "cod_responsable", "estado"))
        .groupBy("cod_responsable", net_value.alias("value"))
        .agg(
            count("*").alias("documents"),
            count_if(col("estado") == codes.VOIDED_STATUS).alias("voided"),
            F.sum("net").alias("net"),
        )
    )
    employee_metrics = (
        with_positions(value_counts, ["cod_responsable"], "value", col("documents"))
        .groupBy("cod_responsable")
        .agg(
            F.sum("documents").alias("documents"),
            (F.sum("voided") / F.sum("documents")).alias("voided_share"),
            exact_sum(col("net")).alias("net_total"),
            median("value").alias("median_net"),
        )
    )
    employee_names = tables.read("contacto", "cod_contacto", "nombre").toDF(
        "cod_responsable", "nombre"
    )
    return (
        with_rank(employee_metrics, -col("net_total"), "net_rank")
        .join(employee_names, "cod_responsable", "left")
        .select(
            *employee_names.columns,
            *employee_metrics.columns[1:],
            col("net_rank").cast("int"),
        )
    )


def account_trailing_returns(
    spark: SparkSession, source: Source, months: int = 6
) -> DataFrame:
    """Total each account's returns over the trailing ``months``, for every day on which it has a return.

    Months vary in length, so a fixed window frame cannot be used. Instead, daily totals are added to a running sum
    and subtracted on the first day they fall outside the window. This needs at most two rows per account and day.
    """
    tables = Tables(spark, source)
    daily_totals = (
        with_net_value(
            tables, returns(tables, "cod_cuenta", "fecha_documento").dropna()
        )
        .groupBy("cod_cuenta", col("fecha_documento").cast("date").alias("day"))
        .agg(count("*").alias("documents"), exact_sum(col("net")).alias("net"))
    )
    day = col("day")
    documents = col("documents")
    net = col("net")
    entry_delta = struct(day, documents, net)
    expiry_delta = struct(
        _window_expiry_date(day, months).alias("day"),
        (-documents).alias("documents"),
        (-net).alias("net"),
    )
    window = (
        Window.partitionBy("cod_cuenta")
        .orderBy(day)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_totals.select("cod_cuenta", inline(array(entry_delta, expiry_delta)))
        .withColumns(
            {
                "trailing_documents": F.sum(documents).over(window),
                "trailing_net": F.sum(net).over(window),
            }
        )
        .filter(documents > 0)
        .select(
            "cod_cuenta",
            day.alias("return_day"),
            add_months(day, -months).alias("window_start"),
            net.alias("day_net"),
            "trailing_documents",
            "trailing_net",
        )
    )


def returning_accounts_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct accounts with returns per month and over the six months ending with it.

    Builds one HyperLogLog sketch per month and unions the sketches for the six-month estimates.
    """
    dated_returns = returns(
        Tables(spark, source), "cod_cuenta", "fecha_documento"
    ).dropna()
    # Hash the account code because the sketch ignores empty strings.
    monthly_sketches = dated_returns.groupBy(
        month_start("fecha_documento").alias("month")
    ).agg(
        count("*").alias("documents"),
        hll_sketch_agg(xxhash64("cod_cuenta"), _SKETCH_PRECISION_BITS).alias("sketch"),
    )
    is_report_month = col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", explode(sequence(lit(0), lit(5))))
        .groupBy(add_months("month", "months_later").alias("month_start"))
        .agg(
            F.max(when(is_report_month, col("documents"))).alias("documents"),
            F.max(when(is_report_month, hll_sketch_estimate("sketch"))).alias(
                "month_accounts"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("six_month_accounts"),
        )
        .dropna(subset="documents")
    )


def _window_expiry_date(day: Column, months: int) -> Column:
    """Return the first date whose trailing window no longer includes ``day``."""
    next_day = date_add(day, 1)
    shifted = add_months(next_day, months)
    was_clamped = dayofmonth(shifted) < dayofmonth(next_day)
    return date_add(shifted, was_clamped.cast("int"))
