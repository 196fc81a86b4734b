"""Price-quantity analysis and price outlier detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    call_function,
    col,
    count,
    desc,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillmart.functions.amounts import is_finite, snap_to_zero
from tillmart.functions.keys import verbatim
from tillmart.operators.quantiles import mean_rank, median, with_positions
from tillmart.operators.running import before, over_group, with_running_aggregates
from tillmart.scratch import ScratchDirectory, materialize
from tillmart.sinks import Target, publish
from tillmart.sources import Source, Tables

_NUM_BEST_SELLERS = 1000


def price_quantity_pairs(
    spark: SparkSession, source: Source, target: Target | None = None
) -> DataFrame:
    """Write the weighted points for a scatter plot of list price against quantity sold."""
    points = (
        _get_priced_sales(Tables(spark, source))
        .groupBy("venta1", "cantidad")
        .agg(F.sum("pairs").alias("pairs"))
    )
    return publish(points, target, "price-quantity")


def price_quantity_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson and Spearman correlations between list price and quantity sold per product group.

    Both use weighted distinct points. Ranks are computed over the distinct values of each variable.
    """
    scratch = ScratchDirectory(spark, "correlation")
    points = _get_finite_price_points(Tables(spark, source)).groupBy(
        "grupo", "venta1", "cantidad"
    )
    points = scratch.keep(points.agg(F.sum("pairs").alias("pairs"))).withColumn(
        "group", verbatim("grupo")
    )
    deviations = scratch.keep(_compute_deviations(points))
    for variable in ("venta1", "cantidad"):
        variable_deviations = deviations.filter(col("variable") == variable).drop(
            "variable"
        )
        points = points.join(
            variable_deviations.toDF(
                "group", variable, f"{variable}_value", f"{variable}_rank"
            ),
            ["group", variable],
        )

    # Rank deviations are exact, so they distinguish zero variance from near-zero variance.
    spearman = _weighted_correlation("venta1_rank", "cantidad_rank")
    pearson = when(
        spearman.isNotNull(), _weighted_correlation("venta1_value", "cantidad_value")
    )
    return points.groupBy("grupo").agg(
        F.sum("pairs").alias("pairs"),
        pearson.alias("pearson"),
        spearman.alias("spearman"),
    )


def price_quantity_sample(
    spark: SparkSession, source: Source, size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` price-quantity pairs per product group, each with equal probability.

    Uses systematic sampling: distinct points are ordered by a seeded hash, then selected at even intervals of
    cumulative weight from a seeded offset. This samples without replacement and avoids exploding points by weight.
    """
    point_cols = ["cod_produc", "venta1", "cantidad"]
    weight = col("pairs")
    total_weight = col("group_pairs")
    ordered_points = with_running_aggregates(
        _get_finite_price_points(Tables(spark, source)),
        ["grupo"],
        [xxhash64(lit(seed), *point_cols), *map(col, point_cols)],
        earlier=before(F.sum, weight),
        group_pairs=over_group(F.sum, weight),
    )
    offset = pmod(xxhash64(lit(seed), "grupo"), total_weight)

    def count_samples_up_to(cumulative_weight: Column) -> Column:
        return call_function(
            "div",
            cumulative_weight * least(lit(size), total_weight) + offset,
            total_weight,
        )

    sample_count = count_samples_up_to(col("earlier") + weight) - count_samples_up_to(
        col("earlier")
    )
    return ordered_points.select(
        "grupo",
        total_weight,
        inline(array_repeat(struct(*point_cols), sample_count.cast("int"))),
    )


def sale_price_outliers(
    spark: SparkSession, source: Source, factor: int = 3, fewest_sales: int = 5
) -> DataFrame:
    """Return sales whose unit price is more than ``factor`` times above or below the product's exact median."""
    sales = compute_unit_prices(Tables(spark, source), "tiquete", "renglon", "fecha")
    price_counts = sales.groupBy("cod_produc", "unit_price").count()
    medians = materialize(
        with_positions(price_counts, ["cod_produc"], "unit_price", col("count"))
        .filter(col("group_size") >= fewest_sales)
        .groupBy(col("cod_produc").alias("product"), "group_size")
        .agg(median("unit_price").alias("median_price")),
        "median-prices",
    )
    price = col("unit_price")
    median_price = col("median_price")
    is_same_product = col("cod_produc") == col("product")
    is_inlier = price.between(median_price / factor, median_price * factor)
    # Drop the best sellers' inliers with a broadcast anti join so hot product keys don't skew the shuffle.
    best_sellers = broadcast(
        medians.orderBy(desc("group_size")).limit(_NUM_BEST_SELLERS)
    )
    return (
        sales.join(best_sellers, is_same_product & is_inlier, "left_anti")
        .join(medians, is_same_product & ~is_inlier)
        .select("cod_produc", "tiquete", "renglon", "fecha", price, median_price)
    )


def price_elasticity_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares regression of log quantity on log unit price per product. The slope is the elasticity.

    A meaningful fit requires at least ten sales, two distinct quantities and prices more than 1% apart.
    """
    log_quantity = log("cantidad")
    log_price = log("unit_price")
    has_variation = (F.max("cantidad") > F.min("cantidad")) & (
        F.max("unit_price") > F.min("unit_price") * 1.01
    )
    return (
        compute_unit_prices(Tables(spark, source))
        .groupBy("cod_produc")
        .agg(
            count("*").alias("sale_rows"),
            snap_to_zero(regr_slope(log_quantity, log_price)).alias("elasticity"),
            snap_to_zero(regr_intercept(log_quantity, log_price)).alias("intercept"),
            snap_to_zero(regr_r2(log_quantity, log_price)).alias("r_squared"),
            has_variation.alias("varies"),
        )
        .filter("sale_rows >= 10 AND varies")
        .drop("varies")
    )


def sale_value_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Approximate the 50th, 90th and 99th percentiles of sale value per product, with at most 0.1% rank error."""
    sales = Tables(spark, source).read("venta01", "cod_produc", "valorbase")
    sales = sales.filter(col("cod_produc").isNotNull() & is_finite(col("valorbase")))
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "valorbase", [p / 100 for p in percentiles], accuracy=1000
    )
    return sales.groupBy("cod_produc").agg(
        count("*").alias("sale_rows"),
        *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
    )


def _get_priced_sales(tables: Tables, *product_columns: str) -> DataFrame:
    """Count the ``pairs`` of sale and product records for each distinct product code, quantity and list price."""
    sales = tables.read("venta01", "cod_produc", "cantidad").dropna()
    products = tables.read("producto", "cod_produc", "venta1", *product_columns).dropna(
        subset="venta1"
    )
    return (
        sales.groupBy(*sales.columns)
        .agg(count("*").alias("sales"))
        .join(
            products.groupBy(*products.columns).agg(count("*").alias("records")),
            "cod_produc",
        )
        .select(
            *products.columns,
            "cantidad",
            (col("sales") * col("records")).alias("pairs"),
        )
    )


def _get_finite_price_points(tables: Tables) -> DataFrame:
    return _get_priced_sales(tables, "grupo").filter(
        is_finite(col("venta1")) & is_finite(col("cantidad"))
    )


def _compute_deviations(points: DataFrame) -> DataFrame:
    """Compute value and rank deviations from their group means for each group, variable and value."""
    weight = col("pairs")
    value = col("value")
    group_size = col("group_size")
    value_counts = (
        points.unpivot(["group", "pairs"], ["venta1", "cantidad"], "variable", "value")
        .groupBy("group", "variable", "value")
        .agg(F.sum(weight).alias("pairs"))
    )
    return with_positions(
        value_counts,
        ["group", "variable"],
        "value",
        weight,
        total=over_group(F.sum, value * weight),
    ).select(
        "variable",
        "group",
        value,
        (value - col("total") / group_size).alias("of_value"),
        (mean_rank() - (group_size + 1) / 2).alias("of_rank"),
    )


def _weighted_correlation(x_col: str, y_col: str) -> Column:
    """Return an aggregate for the weighted correlation of two mean-centred columns; null if either is all zeros."""
    x = col(x_col)
    y = col(y_col)
    weight = col("pairs")
    correlation = try_divide(
        F.sum(weight * x * y), sqrt(F.sum(weight * x * x)) * sqrt(F.sum(weight * y * y))
    )
    return when(F.abs(correlation) > 1, signum(correlation)).otherwise(
        snap_to_zero(correlation)
    )


def compute_unit_prices(tables: Tables, *extra_columns: str) -> DataFrame:
    """Filter to sales with a product code and a finite, positive quantity and value, and add ``unit_price``."""
    quantity = col("cantidad")
    value = col("valorbase")
    return (
        tables.read("venta01", "cod_produc", "cantidad", "valorbase", *extra_columns)
        .filter(
            col("cod_produc").isNotNull()
            & (quantity > 0)
            & (value > 0)
            & is_finite(quantity)
            & is_finite(value)
        )
        .withColumn("unit_price", try_divide(value, quantity))
    )
