"""Predictive maintenance: estimate each line's failure probability and time to failure.

Vibration and temperature tend to rise for hours before a failure and drop after the repair. The
main features therefore compare a line's latest running hour with its rolling baseline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantspark.config import RUNNING, TEMPERATURE, VIBRATION
from plantspark.functions.clock import HOUR, elapsed_time, floor_time, seconds_interval
from plantspark.models.supervised import Predictor, holdout_start
from plantspark.operators.asof import asof_join
from plantspark.plans.gold import in_state
from plantspark.plans.silver import range_flag, filter_valid_rows
from plantspark.plans.state_log import filter_failures
from plantspark.sources.layers import Layer
from plantspark.sources.scratch import materialize

WEAR_SIGNALS = (VIBRATION, TEMPERATURE)

# Window size for a line's rolling-mean baseline, counting only hours with readings.
_BASELINE_HOURS = 7 * 24

# Prior weight, in readings, for shrinking an hour's rise towards zero. This damps noisy hours.
_PRIOR_READINGS = 3

_FEATURES = (
    *(f"{signal}_rise" for signal in WEAR_SIGNALS),
    "vibration_level",
    "just_repaired",
    "is_running",
    "log_hours_since_failure",
)


def with_wear_features(hourly_features: DataFrame, readings: DataFrame) -> DataFrame:
    """Add point-in-time wear features to the hourly feature table, using only data up to each `as_of`."""
    valid_exprs = {s: f"if({range_flag(s)}, {s}, NULL)" for s in WEAR_SIGNALS}
    running_hours = (
        readings.filter(in_state(RUNNING))
        .groupBy(
            "line_id",
            (floor_time("timestamp", HOUR) + seconds_interval(HOUR)).alias("as_of"),
        )
        .agg(
            F.count("*").alias("running_readings"),
            F.min("timestamp").alias("running_from"),
            *(F.expr(f"avg({valid_exprs[s]}) AS {s}") for s in WEAR_SIGNALS),
            *(
                F.expr(f"nullif(count({valid_exprs[s]}), 0) AS {s}_count")
                for s in WEAR_SIGNALS
            ),
        )
    )

    line_window = Window.partitionBy("line_id").orderBy("as_of")
    cumulative_window = line_window.rowsBetween(Window.unboundedPreceding, 0)
    baseline_window = line_window.rowsBetween(1 - _BASELINE_HOURS, 0)

    def forward_fill(value: Column | str) -> Column:
        return F.last(value, ignorenulls=True).over(cumulative_window)

    def compute_rise(signal: str) -> Column:
        weight = F.expr(f"{signal}_count / ({signal}_count + {_PRIOR_READINGS})")
        baseline = F.sum(weight * F.col(signal)).over(baseline_window) / F.sum(
            weight
        ).over(baseline_window)
        return forward_fill(weight) * (forward_fill(signal) - baseline)

    # Readings from before the latest failure are stale: the wear they show has since been repaired.
    is_current = (~F.col("just_repaired")).cast("int")
    return (
        hourly_features.join(running_hours, ["line_id", "as_of"], "left")
        .withColumn("running_from", F.max("running_from").over(cumulative_window))
        .withColumn("hours_since_running", elapsed_time("running_from", "as_of", HOUR))
        .withColumn(
            "just_repaired",
            F.expr("(hours_since_failure < hours_since_running) IS TRUE"),
        )
        .select(
            *hourly_features.columns,
            *((is_current * compute_rise(s)).alias(f"{s}_rise") for s in WEAR_SIGNALS),
            (is_current * forward_fill(VIBRATION)).alias("vibration_level"),
            "just_repaired",
            F.isnotnull("running_readings").alias("is_running"),
            F.expr("ln(1 + least(hours_since_failure, 24)) AS log_hours_since_failure"),
        )
    )


@dataclass(frozen=True)
class FailureForecast:
    """A forecast over the next `horizon` hours. The SQL expression `outcome` derives the target from `hours_left`."""

    predictor: Predictor
    horizon: int
    outcome: str

    def examples(self, features_df: DataFrame, states: DataFrame) -> DataFrame:
        """Return labelled examples for the rows whose full horizon is covered by the state log."""
        log_coverage = (
            filter_valid_rows(states)
            .groupBy("line_id")
            .agg(F.max("event_timestamp").alias("logged_until"))
        )
        failure_cols = {"next_failure_at": "event_timestamp"}
        return (
            asof_join(
                features_df,
                filter_failures(states),
                ["line_id"],
                "as_of",
                "event_timestamp",
                failure_cols,
                ahead=True,
            )
            .join(log_coverage, "line_id")
            .filter(
                F.col("as_of") + seconds_interval(self.horizon * HOUR)
                <= F.col("logged_until")
            )
            .withColumn("hours_left", elapsed_time("as_of", "next_failure_at", HOUR))
            .select(
                *features_df.columns, F.expr(self.outcome).alias(self.predictor.target)
            )
        )

    def backtest(
        self, features_df: DataFrame, states: DataFrame, model: Layer
    ) -> DataFrame:
        """Predict on a holdout of the latest period, training only on rows whose horizon ends by the cutoff."""
        examples = materialize(self.examples(materialize(features_df), states))
        cutoff = holdout_start(examples, "as_of")
        is_train = F.col("as_of") + seconds_interval(self.horizon * HOUR) <= cutoff
        self.predictor.train(examples.filter(is_train), model)
        predictions = self.predictor.predict(
            examples.filter(F.col("as_of") >= cutoff), model
        )
        return predictions.select(
            "line_id", "as_of", self.predictor.target, self.predictor.output
        )


def failure_within(hours: int = 4) -> FailureForecast:
    """Build a forecast of the `probability` that a line fails within `hours`."""
    predictor = Predictor(_FEATURES, target="label", output="probability")
    return FailureForecast(predictor, hours, f"(hours_left <= {hours}) IS TRUE")


def time_to_failure(hours: int = 8) -> FailureForecast:
    """Build a forecast of hours to a line's next failure (`predicted_hr`), capped at `hours`, e.g. one shift."""
    predictor = Predictor(
        _FEATURES, "actual_hr", "predicted_hr", bounds=(0.0, float(hours))
    )
    return FailureForecast(predictor, hours, f"least(hours_left, {hours})")
