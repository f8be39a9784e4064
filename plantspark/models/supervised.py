"""Training, saving and applying linear models, with a time-based holdout for evaluation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.functions.clock import time_literal
from plantspark.models.pooling import WEIGHT, aggregate_to_grid
from plantspark.operators.timeline import Timeline, RunningSum
from plantspark.sources.layers import Layer
from plantspark.sources.scratch import materialize

HOLDOUT_SHARE = 0.25


def holdout_start(
    df: DataFrame, time: Column | str, fraction: float = HOLDOUT_SHARE
) -> Column:
    """Return the start of the holdout period: the latest `fraction` of distinct timestamps, rounded up."""
    distinct_times = materialize(df.select(time).toDF("time").distinct())
    holdout_count = math.ceil(distinct_times.count() * fraction)
    ranked_times = (
        Timeline.by_time(distinct_times, [], ["time"])
        .reversed()
        .scan({"place": RunningSum(F.lit(1))})
    )
    start_row = ranked_times.result().filter(F.col("place") == holdout_count).first()
    return (
        time_literal(start_row["time"])
        if start_row
        else F.lit(None).cast("timestamp_ntz")
    )


@dataclass(frozen=True)
class Predictor:
    """Predicts `target` from finite `features`, as the column `output` clipped to `bounds`.

    Uses logistic regression for a boolean target and ridge regression otherwise. Missing features
    are imputed with 0, so 0 should represent normal conditions. If a `grid` step is set, examples
    are aggregated to that grid before fitting.
    """

    features: Sequence[str]
    target: str
    output: str
    bounds: tuple[float, float] = (0.0, 1.0)
    regularisation: float = 0.01
    grid: float | None = None

    def train(self, examples: DataFrame, model: Layer) -> None:
        """Fit the model on examples with a non-null target, and save it.

        If the target is constant, the model predicts that value. If there are no examples, it
        predicts the midpoint of the bounds.
        """
        labelled = self._with_features(
            examples.filter(F.isnotnull(self.target))
        ).select(*self._inputs, F.col(self.target).cast("double").alias("_target"))
        if self.grid:
            labelled = aggregate_to_grid(labelled, self._inputs, self.grid, "_target")
        min_target, max_target = labelled.select(
            F.min("_target"), F.max("_target")
        ).first()
        if min_target == max_target:
            constant = sum(self.bounds) / 2 if min_target is None else min_target
            stages = [
                SQLTransformer(
                    statement=f"SELECT *, {constant}D AS _value FROM __THIS__"
                )
            ]
        else:
            estimator = self._learner(dict(examples.dtypes)[self.target] == "boolean")
            stages = [
                VectorAssembler(inputCols=self._inputs, outputCol="_features"),
                estimator,
            ]
        Pipeline(stages=stages).fit(labelled).write().overwrite().save(
            self._path(model)
        )

    def predict(self, df: DataFrame, model: Layer) -> DataFrame:
        """Add the saved model's prediction to each row. The prediction is never null."""
        scored = PipelineModel.load(self._path(model)).transform(
            self._with_features(df)
        )
        prediction = (
            vector_to_array(F.col("_chances"))[1]
            if "_chances" in scored.columns
            else "_value"
        )
        lower, upper = map(F.lit, self.bounds)
        return scored.select(
            *df.columns,
            F.greatest(lower, F.least(upper, prediction)).alias(self.output),
        )

    def _learner(self, is_boolean: bool) -> Estimator:
        if is_boolean:
            estimator = LogisticRegression(
                probabilityCol="_chances", maxIter=25, tol=1e-4
            )
        else:
            estimator = LinearRegression()
        estimator.setParams(
            featuresCol="_features",
            labelCol="_target",
            predictionCol="_value",
            regParam=self.regularisation,
        )
        return estimator.setWeightCol(WEIGHT) if self.grid else estimator

    def _path(self, model: Layer) -> str:
        return f"{model.folder}/{self.output}.model"

    @property
    def _inputs(self) -> list[str]:
        return [f"_input_{name}" for name in self.features]

    def _with_features(self, df: DataFrame) -> DataFrame:
        inputs = (
            f"coalesce(double(`{name}`), 0) AS `_input_{name}`"
            for name in self.features
        )
        return df.selectExpr("*", *inputs)
