"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from tests.building import settings
from tests.measuring import measured
from tillmart.operators.joins import join_aggregated
from tillmart.plans.documents.invoices import return_invoice_match
from tillmart.plans.documents.reading import returns, with_net_value
from tillmart.plans.documents.totals import top_returned_products_by_month
from tillmart.plans.quality.arrivals import calls_loaded_twice
from tillmart.plans.returns_fact.prefilter import LINES, TAXES
from tillmart.plans.returns_fact.rows import FactRowBuilder, return_headers
from tillmart.plans.returns_fact.rules import CLOSED_PERIOD
from tillmart.plans.sales.rankings import get_top_products, product_sales_summary
from tillmart.sources import CatalogSchema, Tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def test_header_scan_pushes_down_date_filter_and_prunes_remarks(
    spark, supplied, plan_of
):
    plan = plan_of(return_headers(Tables(spark, supplied), CLOSED_PERIOD))
    assert "GreaterThanOrEqual(fecha_documento,2024-02-29T00:00)" in plan
    assert "LessThanOrEqual(fecha_documento,2024-08-31T23:59:59)" in plan
    assert "observaciones" not in plan


def test_fact_build_broadcasts_small_dimensions_and_uses_no_python_udfs(
    spark, supplied, plan_of
):
    plan = plan_of(FactRowBuilder(Tables(spark, supplied), CLOSED_PERIOD).build())
    assert plan.count("BroadcastHashJoin") == 5 and "Python" not in plan


def test_large_dimensions_are_not_broadcast_and_unskewed_lines_are_scanned_once(
    spark, supplied, plan_of
):
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        fact_df = FactRowBuilder(Tables(spark, supplied), CLOSED_PERIOD).build()
        assert "Broadcast" not in plan_of(fact_df)
        fact_df.collect()
    query_plans = metrics.plans.split("== Physical Plan ==")
    assert [
        sum(f"/{table}.parquet" in plan for plan in query_plans)
        for table in (LINES, TAXES)
    ] == [1, 1]


def test_invoice_match_prefilters_purchases_by_account_and_returned_product(
    spark, supplied
):
    with measured(spark) as metrics:
        return_line_count = len(return_invoice_match(spark, supplied).collect())
    assert metrics.most_written_by_a_stage < 3 * return_line_count


def test_duplicate_call_check_writes_only_duplicates_and_uses_no_window(
    spark, supplied
):
    with settings(spark, NO_BROADCAST_CONF), measured(spark) as metrics:
        duplicate_count = len(calls_loaded_twice(spark, supplied).collect())
    assert (
        "Window" not in metrics.plans
        and metrics.most_written_by_a_stage < 4 * duplicate_count
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_ranking_aggregates_before_shuffle_and_avoids_global_sort(
    spark, supplied, plan_of
):
    plan = plan_of(get_top_products(product_sales_summary(spark, supplied), "cantidad"))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert re.search(r"Exchange hashpartitioning\(cod_produc.*\n.*partial_sum", plan)
    assert "ReadSchema: struct<cod_produc:string,cantidad:double>" in plan


@pytest.mark.usefixtures("like_a_cluster")
def test_tables_bucketed_by_document_join_and_aggregate_without_shuffle(
    spark, supplied, plan_of
):
    for table in ("vista_documento", "vista_documento_detalle"):
        Tables(spark, supplied).read(table).write.bucketBy(
            4, "cod_documento"
        ).saveAsTable(table)
    bucketed = Tables(spark, CatalogSchema("default"))
    assert "Exchange" not in plan_of(with_net_value(bucketed, returns(bucketed)))


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, supplied, plan_of):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial",
        plan_of(top_returned_products_by_month(spark, supplied)),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_join_aggregated_splits_skewed_partition(spark, plan_of):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(20_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )
    thresholds = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    with settings(spark, {f"spark.sql.adaptive.{name}": "1k" for name in thresholds}):
        joined_df = join_aggregated(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 20_000
    assert "skew=true" in plan_of(joined_df)
