"""Models on held-out periods, and on inputs that leave little to learn.

Rows, labels and bounds are checked on two plants. The odd one is pure noise, so accuracy is checked
only on the sample.
"""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plantspark.config import DEFAULT_CONFIG
from plantspark.models import anomalies, defects, failures, modes
from plantspark.models.supervised import Predictor
from plantspark.parallel import run_concurrently
from plantspark.plans import features, gold, silver
from plantspark.queries import models
from plantspark.sources.feeds import MACHINE_STATE, SENSOR
from tests.comparison import assert_same_rows, run_reference_sql
from tests.tables import (
    at,
    column,
    make_feed_df,
    make_state_period,
    reading,
    rows,
    table,
)

MEASUREMENTS = DEFAULT_CONFIG.measurements

MODELS = (
    models.failure_prediction,
    models.time_to_failure_estimate,
    models.defect_rate_prediction,
    models.anomaly_classifier,
    models.anomaly_scores,
    models.operating_modes,
)


@pytest.fixture(scope="module", params=[True, False], ids=["sample", "odd"])
def has_signal(request):
    return request.param


@pytest.fixture(scope="module")
def folder(has_signal, data_root, odd_dir):
    return str(data_root / "sf0.01") if has_signal else odd_dir


@pytest.fixture(scope="module")
def predictions(spark, folder):
    def predict(model):
        return lambda: model(spark, folder).toArrow().to_pandas()

    return run_concurrently(spark, {model.__name__: predict(model) for model in MODELS})


@pytest.fixture(scope="module")
def truth(folder):
    return lambda name: run_reference_sql(folder, name).to_pandas()


def area_under_roc(labels, scores):
    labels = labels.astype(bool)
    positives = labels.sum()
    wins = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return wins / (positives * (~labels).sum())


def error(actual, predicted):
    return math.sqrt(((actual - predicted) ** 2).mean())


def get_test_split_start(times):
    different = sorted(set(times))
    return different[-math.ceil(len(different) / 4)]


def expected_failure_points(truth, hours):
    """Training and test points, with the hours to each one's next failure, by brute force."""
    states = truth("silver_machine_state")
    stops = truth("failure_stops")
    logged_until = (
        states[states["_is_valid"]].groupby("line_id")["event_timestamp"].max()
    )
    points = truth("maintenance_feature_table")[["line_id", "as_of"]]
    horizon = timedelta(hours=hours)
    points = points[points["as_of"] + horizon <= points["line_id"].map(logged_until)]
    pairs = points.merge(stops, on="line_id").query("event_timestamp > as_of")
    next_failure = pairs.groupby(["line_id", "as_of"], as_index=False)[
        "event_timestamp"
    ].min()
    points = points.merge(next_failure, how="left")
    points["hours_left"] = (points["event_timestamp"] - points["as_of"]) / pd.Timedelta(
        hours=1
    )
    start = get_test_split_start(points["as_of"])
    return points[points["as_of"] + horizon <= start], points[points["as_of"] >= start]


def join_with_expected(predicted, expected, keys):
    both = predicted.merge(
        expected, on=keys, validate="one_to_one", suffixes=("", "_expected")
    )
    assert len(both) == len(predicted) == len(expected)
    return both


def test_defect_rates_beat_the_training_mean(predictions, truth, has_signal):
    periods = truth("inspection_conditions").query(
        "reading_count > 0 and total_inspected > 0"
    )
    periods = periods.eval("rate = failed / total_inspected")
    is_test = periods["timestamp"] >= get_test_split_start(periods["timestamp"])
    found = join_with_expected(
        predictions["defect_rate_prediction"],
        periods[is_test],
        ["line_id", "timestamp"],
    )
    assert (found["defect_rate"] == found["rate"]).all()
    assert found["predicted_rate"].between(0, 1).all()
    naive = error(found["rate"], periods["rate"][~is_test].mean())
    if has_signal:
        assert error(found["rate"], found["predicted_rate"]) < 0.85 * naive


@pytest.mark.parametrize(
    ("name", "output", "held_out"),
    [("anomaly_classifier", "probability", True), ("anomaly_scores", "score", False)],
)
def test_labelled_anomalies_stand_out(
    predictions, truth, has_signal, name, output, held_out
):
    valid = (
        truth("silver_sensor")
        .query("_is_valid")
        .dropna(subset=["line_id", "timestamp"])
    )
    if held_out:
        valid = valid[
            valid["timestamp"] >= get_test_split_start(valid["timestamp"].dt.floor("h"))
        ]
    found = join_with_expected(
        predictions[name], valid, ["ingest_seq", "line_id", "timestamp"]
    )
    assert np.isfinite(found[output]).all() and (found[output] >= 0).all()
    labelled = found.dropna(subset="is_anomaly_flag")
    if has_signal:
        assert area_under_roc(labelled["is_anomaly_flag"], labelled[output]) > 0.95


def test_operating_modes_are_tight_and_settled(predictions, truth, has_signal):
    valid = truth("silver_sensor").query("_is_valid")
    found = join_with_expected(predictions["operating_modes"], valid, ["ingest_seq"])
    points = (found[MEASUREMENTS] - found[MEASUREMENTS].mean()) / found[
        MEASUREMENTS
    ].std(ddof=0)
    centres = points.groupby(found["mode_id"]).mean()
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    own = distances[np.arange(len(found)), found["mode_id"]]
    assert list(centres.index) == [0, 1, 2, 3, 4]
    assert (own == distances.min(axis=1)).mean() > 0.99
    if has_signal:
        assert own.sum() < 0.2 * (points**2).sum().sum()


@pytest.mark.parametrize(("different", "expected"), [(0, 0), (1, 1), (3, 3), (5, 5)])
def test_every_mode_is_used_if_there_are_enough_different_readings(
    spark, layer, different, expected
):
    levels = [1e-9 * n for n in range(different - 1)] + [300] * 50 * bool(different)
    readings = make_feed_df(
        spark, SENSOR, [reading(0, power_kw=level) for level in levels]
    )
    modes.fit_modes(readings, MEASUREMENTS, layer)
    assert set(column(modes.assign_modes(readings, layer), "mode_id")) == set(
        range(expected)
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([None], 0.5), ([False, False], 0)]
)
def test_a_predictor_without_anything_to_learn_still_predicts(
    spark, layer, labels, expected
):
    predictor = Predictor(["x"], "label", "chance")
    predictor.train(
        table(spark, "x double, label boolean", [(1, label) for label in labels]), layer
    )
    assert rows(predictor.predict(table(spark, "x double", [(None,)]), layer)) == [
        (None, expected)
    ]


def test_anomaly_scores_are_finite_for_steady_sensors_and_new_lines(spark, layer):
    anomalies.fit_baselines(make_feed_df(spark, SENSOR, map(reading, range(40))), layer)
    later = [
        reading(50),
        reading(51, temperature_c=150),
        reading(52, line_id="new", temperature_c=150),
        reading(53, machine_state="Idle"),
    ]
    scored = anomalies.score(make_feed_df(spark, SENSOR, later), layer)
    usual, hot, hot_elsewhere, unseen = column(scored, "score")
    assert usual == unseen == 0 < hot == pytest.approx(hot_elsewhere)


def test_anomaly_scores_change_smoothly_with_the_number_of_readings(spark, layer):
    lines = {f"L{count}": count for count in (28, 29, 30, 31)}
    history = [
        reading(n, line_id=line) for line, count in lines.items() for n in range(count)
    ]
    anomalies.fit_baselines(
        make_feed_df(spark, SENSOR, [*history, reading(0, power_kw=300)]), layer
    )
    spikes = make_feed_df(
        spark, SENSOR, [reading(99, line_id=line, power_kw=150) for line in lines]
    )
    scores = np.array(column(anomalies.score(spikes, layer), "score"))
    assert scores[1:] / scores[:-1] == pytest.approx(1.03, abs=0.02)


def test_a_line_that_reports_every_ten_minutes_gets_wear_features(spark):
    climbing = [
        reading(minute, vibration_mm_s=2 + minute / 60) for minute in range(0, 600, 10)
    ]
    ends = [("A", at(60 * hour), None) for hour in range(1, 11)]
    hours = table(
        spark, "line_id string, as_of timestamp_ntz, hours_since_failure double", ends
    )
    points = failures.with_wear_features(
        hours, silver.clean_sensor(make_feed_df(spark, SENSOR, climbing))
    )
    assert all(column(points, "is_running", "as_of"))
    assert (np.diff(column(points, "vibration_mm_s_rise", "as_of")) > 0).all()


def test_failure_features_do_not_change_when_the_future_does(spark):
    def features_until(minute):
        sensed = [reading(m, vibration_mm_s=1 + m / 100) for m in range(0, minute, 3)]
        stops = [
            make_state_period("Unplanned Downtime", m, m + 5)
            for m in range(100, minute, 130)
        ]
        readings = silver.clean_sensor(make_feed_df(spark, SENSOR, sensed), fill=False)
        hourly = features.hourly_features(
            readings,
            silver.clean_machine_state(make_feed_df(spark, MACHINE_STATE, stops)),
            silver.empty_silver(spark, "maintenance"),
            gold.empty_gold(spark, "quality_kpis"),
        )
        return failures.with_wear_features(hourly, readings).where(F.hour("as_of") <= 5)

    assert_same_rows(features_until(300), features_until(600))


def test_a_period_is_compared_only_with_periods_that_had_ended(spark):
    records = [
        ("A", at(minute), level)
        for minute, level in [(0, 2), (119, 50), (120, 3), (125, 90)]
    ]
    periods = table(
        spark,
        "line_id string, timestamp timestamp_ntz, avg_vibration_mm_s double",
        records,
    )
    assert column(
        defects.with_line_history(periods), "vibration_rise", "timestamp"
    ) == [None, None, 1, 88]
