"""Segment accounts using k-means on purchase frequency, return frequency and purchase recency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    datediff,
    lit,
    log1p,
    stddev_pop,
    when,
)

from tillmart.functions.clock import midnight
from tillmart.plans.documents.reading import read_returns_and_invoices
from tillmart.scratch import materialize, scratch_path, temporary_scratch
from tillmart.sinks import Table, Target
from tillmart.sources import Source, Tables

AS_OF = date(2024, 8, 31)
FEATURES = ("invoices", "return_documents", "recency_days")


class SegmentModel(NamedTuple):
    """The mean and standard deviation of each log-transformed feature, and the centroids in standardized space."""

    means: list[float]
    spreads: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, activity: DataFrame, num_segments: int = 5, seeds: Sequence[int] = (0, 1)
    ) -> SegmentModel:
        """Cluster distinct feature vectors, weighted by account count, and number segments by ascending invoice count.

        K-means can converge to a poor local optimum, so it runs once per seed and the lowest-cost model is kept.
        """
        log_cols = [log1p(name) for name in FEATURES]
        means, stddevs = activity.agg(
            array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
        ).first()
        if None in means:
            zeros = [0.0] * len(FEATURES)
            return cls(zeros, zeros, [zeros])

        scaler = cls(means, stddevs, [])
        with temporary_scratch(activity.sparkSession, "segment-points") as scratch:
            points = scratch.keep(activity.groupBy(*FEATURES).count())
            points = points.select(
                array_to_vector(array(*scaler._point())).alias("features"), "count"
            )
            # The default solver fails when there are fewer distinct points than segments.
            k_means = KMeans(
                k=num_segments, weightCol="count", maxIter=50, tol=0.01, solver="row"
            )
            models = [k_means.setSeed(seed).fit(points) for seed in seeds]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return scaler._replace(
            centres=sorted(centre.tolist() for centre in best_model.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: Target) -> SegmentModel:
        return cls(*Table(spark, path).read().first())

    def save(self, spark: SparkSession, path: Target) -> None:
        values = (lit(value).alias(name) for name, value in self._asdict().items())
        Table(spark, path).replace(spark.range(1, numPartitions=1).select(*values))

    def assign(self, activity: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the 1-based index of the nearest centroid."""
        point = self._point()
        distances = array(
            *(
                sum((x - c) * (x - c) for x, c in zip(point, centre))
                for centre in self.centres
            )
        )
        return activity.withColumn(
            "segment", array_position(distances, array_min(distances)).cast("int")
        )

    def _point(self) -> list[Column]:
        stats = zip(FEATURES, self.means, self.spreads)
        return [
            (log1p(name) - mean) / stddev if stddev > 1e-12 else lit(0.0)
            for name, mean, stddev in stats
        ]


def account_activity(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute invoice count, return count and days since the last invoice for each account invoiced by ``as_of``."""
    document_date = col("fecha_documento")
    is_return = col("is_return")
    return (
        read_returns_and_invoices(
            Tables(spark, source), "cod_cuenta", "fecha_documento"
        )
        .filter(
            col("cod_cuenta").isNotNull()
            & (document_date < midnight(as_of + timedelta(days=1)))
        )
        .groupBy("cod_cuenta")
        .agg(
            count_if(~is_return).alias("invoices"),
            count_if(is_return).alias("return_documents"),
            datediff(lit(as_of), F.max(when(~is_return, document_date))).alias(
                "recency_days"
            ),
        )
        .filter("invoices > 0")
    )


def account_segments(
    spark: SparkSession,
    source: Source,
    model: Target | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Cluster accounts into five segments and save the scaling parameters and centroids to the table at ``model``."""
    activity = materialize(account_activity(spark, source, as_of), "account-activity")
    segment_model = SegmentModel.fit(activity)
    segment_model.save(spark, model or scratch_path(spark, "segment-model"))
    return segment_model.assign(activity)
