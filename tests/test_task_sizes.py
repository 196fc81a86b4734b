"""Tests that reports on document lines bound the rows per task, regardless of compression ratio."""

import pytest
from pyspark.sql.functions import col, raise_error

from tests.building import make_line, a_return, make_invoice, settings
from tests.comparing import assert_matches_sql
from tests.measuring import ExecutionMetrics, measured
from tillmart.operators.sizing import run_with_sized_partitions
from tillmart.operators.skew import HOT_KEY_ROWS_CONF, TASK_ROWS_CONF
from tillmart.plain_sql import load_sql
from tillmart.plans.catalog import REPORTS
from tillmart.plans.documents.reading import returns, with_net_value
from tillmart.sources import CatalogSchema, Tables

DOCUMENTS = 200
LINES = 10_000
LINES_PER_TASK = 500

# Simulate a line count that is too large for the session's shuffle partitions.
SMALL_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    TASK_ROWS_CONF: str(LINES_PER_TASK),
    HOT_KEY_ROWS_CONF: "1000",
}


@pytest.fixture(params=["even", "one huge document"])
def documents(request, tables) -> str:
    """Create invoices with one return each, duplicating every tenth line."""
    headers = [make_invoice(str(n), estado=3) for n in range(0, DOCUMENTS, 2)]
    for n in range(1, DOCUMENTS, 2):
        headers.append(
            a_return(
                str(n), estado=3, cod_cuenta=str(n % 3), cod_documento_origen=str(n - 1)
            )
        )
    unskewed_count = LINES if request.param == "even" else LINES // 2
    document_ids = (n % DOCUMENTS if n < unskewed_count else 1 for n in range(LINES))
    lines = [
        make_line(str(n), str(document_id), "PQR"[n % 3], cantidad=n % 7, costo=4)
        for n, document_id in enumerate(document_ids)
    ]
    return tables(vista_documento=headers, vista_documento_detalle=lines + lines[::10])


@pytest.fixture(params=["all products differ", "one product on half the lines"])
def many_groups(request, tables) -> str:
    """Create small invoices with one return each, giving nearly as many aggregation groups as lines."""
    document_count = LINES // 2
    headers = [make_invoice(str(n), estado=3) for n in range(0, document_count, 2)]
    headers += [
        a_return(str(n), estado=3, cod_documento_origen=str(n - 1))
        for n in range(1, document_count, 2)
    ]
    unskewed_count = LINES if request.param == "all products differ" else LINES // 2
    lines = [
        make_line(
            str(n),
            str(n % document_count),
            f"P{min(n, unskewed_count)}",
            cantidad=n % 7,
            costo=4,
        )
        for n in range(LINES)
    ]
    return tables(vista_documento=headers, vista_documento_detalle=lines + lines[::10])


def run_and_verify(spark, report_name: str, source_dir: str) -> ExecutionMetrics:
    with settings(spark, SMALL_TASKS_CONF), measured(spark) as metrics:
        assert_matches_sql(
            REPORTS[report_name](spark, source_dir), source_dir, load_sql(report_name)
        )
    return metrics


def test_return_rate_bounds_rows_per_task(spark, documents):
    assert (
        run_and_verify(spark, "product_return_rate", documents).most_fetched_by_a_task
        < 3 * LINES_PER_TASK
    )


def test_product_margin_bounds_rows_per_task(spark, documents):
    assert (
        run_and_verify(
            spark, "product_margin_after_returns", documents
        ).most_fetched_by_a_task
        < 3 * LINES_PER_TASK
    )


def test_product_margin_bounds_rows_per_task_with_many_products(spark, many_groups):
    assert (
        run_and_verify(
            spark, "product_margin_after_returns", many_groups
        ).most_fetched_by_a_task
        < 3 * LINES_PER_TASK
    )


def test_over_returned_products_bounds_rows_per_task(spark, documents):
    assert (
        run_and_verify(
            spark, "over_returned_products", documents
        ).most_fetched_by_a_task
        < 3 * LINES_PER_TASK
    )


def test_over_returned_products_bounds_rows_per_task_with_many_invoices(
    spark, many_groups
):
    assert (
        run_and_verify(
            spark, "over_returned_products", many_groups
        ).most_fetched_by_a_task
        < 3 * LINES_PER_TASK
    )


def test_large_input_bucketed_by_document_is_not_shuffled(spark, documents):
    spark.sql("CREATE SCHEMA IF NOT EXISTS bucketed")
    for table in ("vista_documento", "vista_documento_detalle"):
        writer = Tables(spark, documents).read(table).write.bucketBy(4, "cod_documento")
        writer.saveAsTable(f"bucketed.{table}", mode="overwrite")
    bucketed = Tables(spark, CatalogSchema("bucketed"))
    with settings(spark, SMALL_TASKS_CONF | {HOT_KEY_ROWS_CONF: str(2 * LINES)}):
        net_value_df = with_net_value(bucketed, returns(bucketed))
        with measured(spark) as metrics:
            assert len(net_value_df.collect()) == DOCUMENTS // 2
    assert metrics.shuffled == 0


def test_aqe_does_not_coalesce_sized_partitions_of_compressible_rows(spark):
    df = spark.range(LINES).select((col("id") * 2).alias("key"))
    coalesce_conf = SMALL_TASKS_CONF | {
        "spark.sql.adaptive.coalescePartitions.enabled": "true"
    }
    with settings(spark, coalesce_conf), measured(spark) as metrics:
        assert (
            len(run_with_sized_partitions(df.groupBy("key").count(), df).collect())
            == LINES
        )
    assert 0 < metrics.most_fetched_by_a_task < 2 * LINES_PER_TASK


def test_run_with_sized_partitions_restores_conf_on_success_and_failure(spark):
    df = spark.range(LINES)
    with settings(spark, SMALL_TASKS_CONF):
        original_conf = spark.conf.getAll
        run_with_sized_partitions(df, df)
        assert spark.conf.getAll == original_conf
        with pytest.raises(Exception, match="made-up failure"):
            run_with_sized_partitions(
                df.filter(raise_error("made-up failure").isNull()), df
            )
        assert spark.conf.getAll == original_conf
