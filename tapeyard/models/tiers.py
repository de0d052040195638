"""Liquidity tiers: k-means clusters of instruments by tick activity, spread and top-of-book depth."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    zip_with,
)

from tapeyard.functions.prices import has_top_of_book_volume, relative_spread
from tapeyard.models.saved import SavedModel
from tapeyard.records import INSTRUMENT_KEY
from tapeyard.session import cached, get_shuffle_partitions

FEATURES = ["log_ticks", "log_spread", "log_depth"]
_MAX_ATTEMPTS = 10


def compute_liquidity_features(ticks: DataFrame) -> DataFrame:
    """Compute `FEATURES` for each instrument from its ticks with a valid top of book."""
    aggregations = [
        count("*"),
        avg(relative_spread()),
        avg(col("bid_volume_1") + col("ask_volume_1")),
    ]
    log_features = (
        log(aggregation).alias(name)
        for aggregation, name in zip(aggregations, FEATURES)
    )
    return (
        ticks.filter(has_top_of_book_volume())
        .groupBy(INSTRUMENT_KEY)
        .agg(*log_features)
    )


@dataclass(frozen=True)
class LiquidityTiers(SavedModel):
    """K-means model on features standardised as `(value - mean) * scale`, with `centres` in ascending spread order."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]
    converged: bool = True

    @classmethod
    def fit(
        cls, features: DataFrame, num_tiers: int = 4, max_steps: int = 300
    ) -> LiquidityTiers:
        """Fit `num_tiers` non-empty clusters, or fewer only if there are fewer distinct feature vectors."""
        scales = (
            expr(f"IF(min({name}) < max({name}), 1 / stddev_pop({name}), 0D)")
            for name in FEATURES
        )
        means = (expr(f"coalesce(avg({name}), 0D)") for name in FEATURES)
        scaler = cls(*features.agg(array(*means), array(*scales)).first(), centres=[])

        # Deduplicate into weighted points. Fixed partitioning and sort order make seeded initialisation reproducible.
        points = features.groupBy(scaler._point().alias("point")).count()
        partitioned_points = points.repartition(
            get_shuffle_partitions(features.sparkSession), "point"
        ).sortWithinPartitions("point")
        with cached(partitioned_points):
            centroids, converged = _fit_kmeans(partitioned_points, num_tiers, max_steps)
        return cls(
            scaler.means,
            scaler.scales,
            sorted(centroids, key=lambda centroid: (centroid[1], centroid)),
            converged,
        )

    def tier(self) -> Column:
        """Return the 1-based index of the centroid nearest to each row's `FEATURES`."""
        if not self.centres:
            return lit(None).cast("int")
        deltas = (
            zip_with(self._point(), lit(centroid), lambda x, c: x - c)
            for centroid in self.centres
        )
        squared_distances = array(
            *(
                aggregate(delta, lit(0.0), lambda acc, x: acc + x * x)
                for delta in deltas
            )
        )
        return array_position(squared_distances, array_min(squared_distances)).cast(
            "int"
        )

    def _point(self) -> Column:
        """Return standardised features, rounded so they do not depend on Spark's floating-point summation order."""
        scaling_params = zip(FEATURES, self.means, self.scales)
        return array(
            *(
                F.round((col(name) - mean) * scale, 9)
                for name, mean, scale in scaling_params
            )
        )


def _fit_kmeans(
    points: DataFrame, num_clusters: int, max_steps: int
) -> tuple[list[list[float]], bool]:
    """Fit k-means and return the centroids and whether they converged before reaching `max_steps`."""
    if points.count() <= num_clusters:
        return [row.point for row in points.collect()], True
    for seed in range(_MAX_ATTEMPTS):
        # The block solver fails, rather than leaving a cluster empty, when initialisation finds too few centroids.
        kmeans = KMeans(
            weightCol="count",
            k=num_clusters,
            initSteps=4,
            solver="row",
            maxIter=max_steps,
            seed=seed,
        )
        model = kmeans.fit(points.withColumn("features", array_to_vector(col("point"))))
        if np.count_nonzero(model.summary.clusterSizes) == num_clusters:
            return [
                centroid.tolist() for centroid in model.clusterCenters()
            ], model.summary.numIter < max_steps
    raise RuntimeError(f"{_MAX_ATTEMPTS} starts of k-means all left a cluster empty")
