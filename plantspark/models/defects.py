"""Predict a period's defect rate from process conditions before its inspection results arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantspark.config import DEFAULT_CONFIG, VIBRATION, PlantConfig
from plantspark.functions.clock import HOUR, period_index
from plantspark.models.supervised import Predictor, holdout_start
from plantspark.plans.cross_feed import measured_periods
from plantspark.sources.layers import Layer
from plantspark.sources.scratch import materialize


def with_line_history(periods: DataFrame) -> DataFrame:
    """Add each period's increase in vibration over the mean of the line's completed periods."""
    periods_by_hour = periods.withColumn("hour", period_index("timestamp", HOUR))
    # Exclude the previous hour too, since its periods may still be in progress.
    history_window = (
        Window.partitionBy("line_id")
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -2)
    )
    baselines = (
        periods_by_hour.groupBy("line_id", "hour")
        .agg(F.avg(f"avg_{VIBRATION}").alias("norm"))
        .withColumn("norm", F.avg("norm").over(history_window))
    )
    return periods_by_hour.join(baselines, ["line_id", "hour"]).selectExpr(
        *periods.columns,
        f"avg_{VIBRATION} - norm AS vibration_rise",
        f"greatest(avg_{VIBRATION} - norm, 0) AS vibration_excess",
    )


def defect_predictor(config: PlantConfig = DEFAULT_CONFIG) -> Predictor:
    features = [
        *(f"avg_{m}" for m in config.measurements),
        "vibration_rise",
        "vibration_excess",
    ]
    return Predictor(features, "defect_rate", "predicted_rate", regularisation=1e-4)


def backtest(
    conditions: DataFrame, model: Layer, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Train on earlier inspection periods and predict on a holdout of the most recent ones."""
    periods = materialize(with_line_history(materialize(measured_periods(conditions))))
    is_test = F.col("timestamp") >= holdout_start(periods, "timestamp")
    predictor = defect_predictor(config)
    predictor.train(periods.filter(~is_test), model)
    predictions = predictor.predict(periods.filter(is_test), model)
    return predictions.select(
        "line_id", "timestamp", predictor.target, predictor.output
    )
