"""Detect anomalous readings against baselines for each line and machine state.

All functions expect valid silver readings with a non-null line ID and timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.config import DEFAULT_CONFIG, PlantConfig
from plantspark.functions.clock import HOUR, floor_time
from plantspark.models.supervised import Predictor, holdout_start
from plantspark.operators.quantiles import exact_quantiles
from plantspark.plans.sensor_statistics import sensor_values
from plantspark.sources.feeds import INGEST_SEQ
from plantspark.sources.layers import Layer

LABEL = "is_anomaly_flag"

# Prior weight, in readings, for shrinking a line's baseline towards that of all lines in the same state.
_PRIOR_READINGS = 3

# The interquartile range of a normal distribution, in standard deviations.
_IQR_IN_SIGMAS = 1.349

# Minimum spread as a fraction of the valid range. Keeps z-scores finite for constant sensors.
_MIN_SPREAD = 0.001


def fit_baselines(
    readings: DataFrame, model: Layer, config: PlantConfig = DEFAULT_CONFIG
) -> None:
    """Save the median and robust spread of each measurement per line and state, and pooled per state.

    Quartiles are used because they are robust to the outliers being detected. Labels are not used.
    """
    group_cols = ["line_id", "machine_state"]
    values = sensor_values(readings, config, *group_cols)
    quartiles = exact_quantiles(
        values, [*group_cols, "sensor"], {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    line_aggs, state_aggs = [], []
    for m, (low, high) in config.sensor_ranges.items():
        spread = f"greatest((q3 - q1) / {_IQR_IN_SIGMAS}, {_MIN_SPREAD * (high - low)})"
        line_aggs += [
            f"max(if(sensor = '{m}', q2, NULL)) AS center_{m}",
            f"max(if(sensor = '{m}', {spread}, NULL)) AS spread_{m}",
        ]
        state_aggs += [
            f"sum(center_{m} * value_count) / sum(value_count) AS state_center_{m}",
            f"sqrt(avg(pow(spread_{m}, 2)) + var_pop(center_{m})) AS state_spread_{m}",
        ]
    line_baselines = quartiles.groupBy(*group_cols, "value_count").agg(
        *map(F.expr, line_aggs)
    )
    saved_baselines = model.write("line_norms", line_baselines)
    model.write(
        "state_norms",
        saved_baselines.groupBy("machine_state").agg(*map(F.expr, state_aggs)),
    )


def with_z_scores(readings: DataFrame, model: Layer, config: PlantConfig) -> DataFrame:
    """Add `z_<measurement>`, the robust z-score of each value against its saved baseline.

    A line's baseline is shrunk towards that of all lines, less so as its reading count grows. The
    z-score is 0 for states not seen in training.
    """
    line_weight = f"value_count / (value_count + {_PRIOR_READINGS})"
    center, spread = (
        f"(state_{stat} + coalesce({line_weight} * ({stat} - state_{stat}), 0))"
        for stat in ("center_{0}", "spread_{0}")
    )
    z_score_template = f"coalesce(try_divide({{0}} - {center}, {spread}), 0) AS z_{{0}}"
    return (
        readings.join(model.require("line_norms"), ["line_id", "machine_state"], "left")
        .join(model.require("state_norms"), "machine_state", "left")
        .selectExpr(
            *readings.columns, *map(z_score_template.format, config.measurements)
        )
    )


def score(
    readings: DataFrame, model: Layer, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add `score`, the root mean square of a reading's z-scores. A typical reading scores about 1."""
    sum_of_squares = " + ".join(f"z_{m} * z_{m}" for m in config.measurements)
    return with_z_scores(readings, model, config).selectExpr(
        *readings.columns,
        f"sqrt(({sum_of_squares}) / {len(config.measurements)}) AS score",
    )


def _build_classifier(config: PlantConfig) -> Predictor:
    features = [
        f"{direction}_{m}"
        for m in config.measurements
        for direction in ("above", "below")
    ]
    return Predictor(features, LABEL, "probability", regularisation=1e-4, grid=0.5)


def _with_classifier_features(
    readings: DataFrame, model: Layer, config: PlantConfig
) -> DataFrame:
    """Add the positive and negative parts of each z-score, log-scaled so that extremes do not dominate."""
    return with_z_scores(readings, model, config).selectExpr(
        *readings.columns,
        *(f"ln(1 + greatest(z_{m}, 0)) AS above_{m}" for m in config.measurements),
        *(f"ln(1 + greatest(-z_{m}, 0)) AS below_{m}" for m in config.measurements),
    )


def train_classifier(
    readings: DataFrame, model: Layer, config: PlantConfig = DEFAULT_CONFIG
) -> None:
    """Fit and save the baselines and a classifier that predicts anomaly labels from z-scores."""
    fit_baselines(readings, model, config)
    training_df = _with_classifier_features(readings, model, config)
    _build_classifier(config).train(training_df, model)


def classify(
    readings: DataFrame, model: Layer, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the `probability` that a reading would be labelled as an anomaly."""
    features_df = _with_classifier_features(readings, model, config)
    predictions = _build_classifier(config).predict(features_df, model)
    return predictions.select(*readings.columns, "probability")


def backtest(
    readings: DataFrame, model: Layer, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Train on earlier labelled readings and classify a holdout of the most recent clock hours."""
    is_test = F.col("timestamp") >= holdout_start(
        readings, floor_time("timestamp", HOUR)
    )
    train_classifier(readings.filter(~is_test & F.isnotnull(LABEL)), model, config)
    predictions = classify(readings.filter(is_test), model, config)
    return predictions.select(INGEST_SEQ, "line_id", "timestamp", LABEL, "probability")
