"""Reports that match returns to their original invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from tillmart.functions.amounts import QUANTITY, exact_sum
from tillmart.functions.clock import descending_time_key, month_index, month_start
from tillmart.operators.narrowing import split_by_bloom_filter
from tillmart.operators.running import before, with_running_aggregates
from tillmart.plans.documents.reading import (
    read_all_raw_lines,
    read_invoices,
    read_deduplicated_lines,
    returns,
    partition_by_document_volume,
)
from tillmart.scratch import materialize
from tillmart.sources import Source, Tables


def return_invoice_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match each return line to the account's latest prior purchase of the product to compare refund and price paid."""
    tables = Tables(spark, source)
    timestamp = col("fecha_documento")
    price = col("precio_bruto_unidad")
    is_return = col("is_return")
    all_lines = read_all_raw_lines(tables, "cod_producto", "precio_bruto_unidad")
    match_key = struct("cod_cuenta", "cod_producto").alias("pair")

    def join_lines(headers: DataFrame) -> DataFrame:
        candidates, _ = split_by_bloom_filter(all_lines, "cod_documento", headers)
        return candidates.join(headers, "cod_documento").select(
            "cod_documento_detalle", match_key, timestamp, price
        )

    return_lines = materialize(
        join_lines(returns(tables, "cod_cuenta", "fecha_documento")), "return-lines"
    )
    invoice_lines = join_lines(
        read_invoices(tables, "cod_cuenta", "fecha_documento").dropna()
    ).filter("pair.cod_producto IS NOT NULL")
    # Prefilter purchases, since most are never returned. Bloom filter false positives match no return.
    invoice_lines, _ = split_by_bloom_filter(invoice_lines, "pair", return_lines)

    # Union both line types into one timeline per account and product. Purchases sort before returns on timestamp ties.
    purchase = when(
        ~is_return,
        struct(
            descending_time_key(timestamp).alias("age"),
            "cod_documento_detalle",
            timestamp,
            price,
        ),
    )
    timeline = return_lines.withColumn("is_return", lit(True)).union(
        invoice_lines.withColumn("is_return", lit(False))
    )
    matched = with_running_aggregates(
        timeline,
        ["pair"],
        [timestamp, is_return],
        keep=is_return,
        last=before(F.min, purchase),
    )
    return matched.select(
        "cod_documento_detalle",
        col("last.cod_documento_detalle").alias("invoice_line"),
        datediff(timestamp, "last.fecha_documento").alias("days_since"),
        (price - col("last.precio_bruto_unidad")).alias("price_difference"),
    ).distinct()


def over_returned_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find invoice and product pairs where the returned quantity exceeds the invoiced quantity."""
    tables = Tables(spark, source)
    links = returns(tables, "cod_documento_origen").toDF("return", "invoice")
    links = links.join(read_invoices(tables).toDF("invoice"), "invoice", "left_semi")
    # Combine the IDs of returns and their invoices so the lines are joined only once.
    documents = links.select(
        "invoice", explode(array("invoice", "return")).alias("cod_documento")
    ).distinct()

    is_return = col("cod_documento") != col("invoice")
    quantity = col("cantidad")
    over_returned = (
        read_deduplicated_lines(tables, documents, "cod_producto", "cantidad")
        .dropna(subset="cod_producto")
        .groupBy("invoice", "cod_producto", "cod_documento")
        .agg(F.sum(quantity).alias("cantidad"))
        .groupBy("invoice", "cod_producto")
        .agg(
            exact_sum(when(~is_return, quantity), QUANTITY).alias("invoiced"),
            exact_sum(when(is_return, quantity), QUANTITY).alias("returned"),
            count_if(is_return).alias("return_documents"),
        )
        .filter("return_documents > 0 AND returned > invoiced")
        .withColumnRenamed("invoice", "cod_documento")
    )
    return partition_by_document_volume(tables, over_returned)


def find_first_returns(tables: Tables, dated_invoices: DataFrame) -> DataFrame:
    """Find invoices with a linked return on or after the invoice date. ``returned_at`` is the earliest such return."""
    return_dates = (
        returns(tables, "cod_documento_origen", "fecha_documento")
        .drop("cod_documento")
        .distinct()
    )
    return (
        dated_invoices.join(
            return_dates.toDF("cod_documento", "returned_at"), "cod_documento"
        )
        .filter("returned_at >= fecha_documento")
        .groupBy("cod_documento", "fecha_documento")
        .agg(F.min("returned_at").alias("returned_at"))
    )


def invoice_return_cohorts(
    spark: SparkSession, source: Source, months: int = 6
) -> DataFrame:
    """Compute the share of each monthly invoice cohort with a return within 0 to ``months`` calendar months."""
    tables = Tables(spark, source)
    dated_invoices = read_invoices(tables, "fecha_documento").dropna()
    cohort = month_start("fecha_documento").alias("cohort_month")
    delay = (month_index("returned_at") - month_index("fecha_documento")).alias("delay")
    cohort_sizes = dated_invoices.groupBy(cohort).agg(count("*").alias("invoices"))
    delay_counts = (
        find_first_returns(tables, dated_invoices).groupBy(cohort, delay).count()
    )
    count_in_window = when(col("delay") <= col("months_after"), col("count")).otherwise(
        0
    )
    return (
        cohort_sizes.join(delay_counts, "cohort_month", "left")
        .withColumn("months_after", explode(sequence(lit(0), lit(months))))
        .groupBy("cohort_month", "months_after", "invoices")
        .agg(F.sum(count_in_window).alias("returned_invoices"))
        .withColumn("returned_share", col("returned_invoices") / col("invoices"))
    )
