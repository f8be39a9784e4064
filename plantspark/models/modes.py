"""Identify operating modes by clustering similar readings, regardless of their reported machine state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.models.pooling import WEIGHT, aggregate_to_grid
from plantspark.sources.layers import Layer

Centroids = list[list[float]]

# Grid cell size for pre-aggregating readings, in standard deviations. Small relative to a cluster.
_GRID_STEP = 0.25

# Clustering has converged once an iteration reassigns at most this fraction of the readings.
_CONVERGENCE_TOLERANCE = 0.01

_MAX_ITERATIONS = 100


def fit_modes(
    readings: DataFrame,
    measurements: Sequence[str],
    model: Layer,
    num_modes: int = 5,
    seed: int = 1,
) -> None:
    """Fit and save the scaling parameters and k-means centroids. Measurements must be non-null."""
    stats_template = (
        "struct('{0}' AS sensor, avg({0}) AS mean, stddev_pop({0}) AS deviation)"
    )
    scaling_stats = F.array(*(F.expr(stats_template.format(m)) for m in measurements))
    model.write(
        "scaling", readings.agg(scaling_stats.alias("rows")).select(F.inline("rows"))
    )

    scaled_df, feature_cols = _standardise(readings, model, measurements)
    grid_df = aggregate_to_grid(scaled_df, feature_cols, _GRID_STEP).withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    centroids = []
    if not grid_df.isEmpty():
        # The block solver fails if there are fewer grid cells than clusters.
        kmeans_model = KMeans(
            k=num_modes, weightCol=WEIGHT, solver="row", seed=seed, tol=0.005
        ).fit(grid_df)
        centroids = _refine_centroids(
            scaled_df,
            feature_cols,
            [centroid.tolist() for centroid in kmeans_model.clusterCenters()],
            num_modes,
        )

    centroids_df = readings.sparkSession.tvf.posexplode(
        F.lit(centroids).cast("array<array<double>>")
    )
    coordinates = (f"col[{i}] AS {m}" for i, m in enumerate(measurements))
    model.write("centres", centroids_df.selectExpr("pos AS mode_id", *coordinates))


def assign_modes(readings: DataFrame, model: Layer) -> DataFrame:
    """Add `mode_id`, the index of the saved centroid nearest to each standardised reading."""
    centroids_df = model.require("centres")
    centroids = [centroid for _, *centroid in sorted(centroids_df.collect())]
    scaled_df, feature_cols = _standardise(readings, model, centroids_df.columns[1:])
    return scaled_df.select(
        *readings.columns,
        _nearest_centroid(feature_cols, centroids)["mode_id"].alias("mode_id"),
    )


def _standardise(
    readings: DataFrame, model: Layer, measurements: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a standardised column per measurement, and return the DataFrame and the new column names."""
    scaled_by_sensor = {
        row.sensor: F.zeroifnull(
            F.try_divide(F.col(row.sensor) - row.mean, F.lit(row.deviation))
        )
        for row in model.require("scaling").collect()
    }
    scaled_cols = {f"_scaled_{m}": scaled_by_sensor[m] for m in measurements}
    return readings.withColumns(scaled_cols), list(scaled_cols)


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its index, `mode_id`."""

    def build_candidate_expr(mode_id: int, centroid: list[float]) -> str:
        diffs = (
            f"({col_name} - {coordinate!r}D)"
            for col_name, coordinate in zip(feature_cols, centroid, strict=True)
        )
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"struct({distance} AS distance, {mode_id} AS mode_id)"

    candidates = ", ".join(
        build_candidate_expr(*indexed_centroid)
        for indexed_centroid in enumerate(centroids)
    )
    return F.array_min(
        F.expr(f"array({candidates})").cast(
            "array<struct<distance: double, mode_id: int>>"
        )
    )


def _refine_centroids(
    scaled_df: DataFrame,
    feature_cols: Sequence[str],
    centroids: Centroids,
    num_modes: int,
) -> Centroids:
    """Refine the centroids with k-means on the unaggregated readings. One iteration is usually enough.

    An empty cluster is reseeded at the reading farthest from its centroid. Each pass computes the new
    means and counts the readings reassigned by the previous iteration.
    """
    prev_centroids = None
    for _ in range(_MAX_ITERATIONS):
        is_reassigned = (
            F.col("_nearest.mode_id")
            != _nearest_centroid(feature_cols, prev_centroids)["mode_id"]
            if prev_centroids
            else F.lit(True)
        )
        modes = sorted(
            scaled_df.withColumn("_nearest", _nearest_centroid(feature_cols, centroids))
            .groupBy("_nearest.mode_id")
            .agg(
                F.array(*map(F.avg, feature_cols)).alias("mean"),
                F.max(F.array("_nearest.distance", *feature_cols)).alias("worst"),
                F.count("*").alias("readings"),
                F.count_if(is_reassigned).alias("moved"),
            )
            .collect()
        )
        if sum(mode.moved for mode in modes) <= _CONVERGENCE_TOLERANCE * sum(
            mode.readings for mode in modes
        ):
            return prev_centroids
        active_centroids = [centroids[mode.mode_id] for mode in modes]
        distance, *farthest_point = max(mode.worst for mode in modes)
        if len(active_centroids) < num_modes and distance > 0:
            prev_centroids, centroids = None, [*active_centroids, farthest_point]
        else:
            prev_centroids, centroids = active_centroids, [mode.mean for mode in modes]
    return centroids
