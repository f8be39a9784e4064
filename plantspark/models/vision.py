"""Defect classification from images of inspected parts, as a cross-check on the inspector's category.

Each image is expected to show an evenly lit surface, so that outlier pixels indicate a defect.
The image is reduced to a few features describing that region's size, contrast and shape.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantspark.models.supervised import holdout_start
from plantspark.operators.dedup import keep_first
from plantspark.plans.silver import filter_valid_rows
from plantspark.sources.layers import Layer
from plantspark.sources.scratch import materialize

NO_DEFECT = "No defect"

# A pixel is part of a defect mark if it is over this many noise standard deviations from the background grey.
_MARK_SIGMAS = 4.5

# Scale factor from median absolute deviation (MAD) to standard deviation for Gaussian noise.
_SIGMA_PER_MAD = 1.4826


def read_images(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder's images, including unreadable ones. Files are named by inspection id, such as `IN-17.png`."""
    images = spark.read.format("image").load(folder)
    file_stem = F.regexp_extract("image.origin", r"([^/]+)\.[^./]+$", 1)
    return images.select(file_stem.alias("inspection_id"), "image")


def extract_mark_features(image_column: str) -> Column:
    """Return the defect mark's area, contrast, length, width and distance from the centre as an array.

    The result is null for an unreadable image.
    """

    def compute_features(grey: np.ndarray) -> np.ndarray:
        image_count, height, width = grey.shape
        pixels = grey.reshape(image_count, -1)
        residuals = pixels - np.median(pixels, axis=1, keepdims=True)
        noise_sigma = np.maximum(
            _SIGMA_PER_MAD * np.median(abs(residuals), axis=1, keepdims=True), 1
        )
        mask = abs(residuals) > _MARK_SIGMAS * noise_sigma
        weights = mask / np.maximum(mask.sum(axis=1, keepdims=True), 1)

        rows, columns = np.indices((height, width)).reshape(2, -1) + 0.5
        y, x = rows / height - 0.5, columns / width - 0.5
        mean_x, mean_y, xx, yy, xy = (
            weights @ np.stack([x, y, x * x, y * y, x * y], axis=1)
        ).T
        var_x = xx - mean_x**2
        var_y = yy - mean_y**2
        covariance = xy - mean_x * mean_y
        eigenvalue_offset = np.hypot((var_x - var_y) / 2, covariance)
        axes = [
            np.sqrt(np.maximum((var_x + var_y) / 2 + sign * eigenvalue_offset, 0))
            for sign in (1, -1)
        ]
        contrast = (weights * residuals).sum(axis=1) / 255
        return np.stack(
            [mask.mean(axis=1), contrast, *axes, np.hypot(mean_x, mean_y)], axis=1
        )

    @F.pandas_udf("array<double>")
    def extract_features_udf(images: pd.DataFrame) -> pd.Series:
        features = {}
        for shape, positions in images.groupby(
            ["height", "width", "nChannels"]
        ).indices.items():
            if min(shape) > 0:
                data = np.frombuffer(b"".join(images["data"].iloc[positions]), np.uint8)
                colours = data.reshape(-1, *shape)[..., :3]
                features |= zip(
                    positions, compute_features(colours.mean(axis=3, dtype=np.float32))
                )
        return pd.Series(map(features.get, range(len(images))), dtype=object)

    return extract_features_udf(image_column)


def build_image_features(images: DataFrame, inspections: DataFrame) -> DataFrame:
    """Join each image's `mark` features to the result and `recorded_category` of its valid inspection.

    Features are extracted before the join, so pixel data is never shuffled. Inspections are
    deduplicated by id, keeping the earliest.
    """
    results = filter_valid_rows(inspections, "inspection_id", "timestamp").select(
        "inspection_id",
        "timestamp",
        "line_id",
        "total_inspected",
        "failed",
        F.coalesce("defect_category", F.lit(NO_DEFECT)).alias("recorded_category"),
    )
    features_df = images.select(
        "inspection_id", extract_mark_features("image").alias("mark")
    )
    return keep_first(results, ["inspection_id"], F.struct(*results.columns)).join(
        features_df, "inspection_id"
    )


def train(features_df: DataFrame, model: Layer) -> None:
    """Fit and save a classifier that predicts the recorded category from the `mark` features."""
    features_df = features_df.where("mark IS NOT NULL")
    stages = []
    if features_df.select(
        F.min("recorded_category") < F.max("recorded_category")
    ).first()[0]:
        stages = [
            StringIndexer(inputCol="recorded_category", outputCol="label"),
            NaiveBayes(modelType="gaussian"),
        ]
    Pipeline(stages=stages).fit(_with_features(features_df)).write().overwrite().save(
        _path(model)
    )


def classify(features_df: DataFrame, model: Layer) -> DataFrame:
    """Add the predicted `seen_category` and its `confidence`.

    Both are null for unreadable images, and for all rows if training had fewer than two categories.
    """
    unclassified = features_df.selectExpr(
        "*", "string(NULL) AS seen_category", "double(NULL) AS confidence"
    )
    if not (stages := PipelineModel.load(_path(model)).stages):
        return unclassified
    indexer, classifier = stages
    scored = classifier.transform(
        _with_features(features_df.where("mark IS NOT NULL"))
    ).select(
        *features_df.columns,
        F.get(F.lit(list(indexer.labels)), F.col("prediction").cast("int")).alias(
            "seen_category"
        ),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
    return scored.unionByName(unclassified.where("mark IS NULL"))


def backtest(images: DataFrame, inspections: DataFrame, model: Layer) -> DataFrame:
    """Train on earlier images, classify the latest ones, and compare with the recorded categories."""
    features_df = materialize(build_image_features(images, inspections))
    is_test = F.col("timestamp") >= holdout_start(features_df, "timestamp")
    train(features_df.where(~is_test), model)
    predictions = classify(features_df.where(is_test), model).drop("mark")
    return predictions.withColumn(
        "agrees", F.expr("seen_category <=> recorded_category")
    )


def _with_features(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector(F.col("mark")))


def _path(model: Layer) -> str:
    return f"{model.folder}/marks.model"
