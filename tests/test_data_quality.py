from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantspark.config import SENSOR_RANGES
from plantspark.plans import data_quality, diagnostics, reports
from plantspark.plans.data_quality import DIMENSIONS, score_column
from plantspark.queries.data_quality import approx_key_uniqueness
from plantspark.queries.sensor_statistics import (
    approx_iqr_outliers,
    approx_sensor_quantiles,
    sensor_control_limits,
)
from plantspark.sources.feeds import ERP, FEEDS, SENSOR
from tests.comparison import run_reference_sql
from tests.tables import make_feed_df, reading, rows, table


def make_scores_df(spark, **scores):
    schema = ", ".join(
        ["domain string", *(f"{score_column(name)} double" for name in scores)]
    )
    return table(spark, schema, [("sensor", *scores.values())])


def assert_near_rank(estimate, values, quantile):
    sorted_values, size = np.sort(values), len(values)
    min_rank = max(int(np.floor((quantile - 0.001) * size)), 1)
    max_rank = min(int(np.ceil((quantile + 0.001) * size + 1)), size)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.mark.parametrize(
    ("records", "expected"),
    [([(1, 4), (2, 5)], 100), ([(1, 4), (None, 5), (3, None)], 66.67), ([], 0)],
)
def test_completeness_counts_non_null_values_in_existing_columns(
    spark, records, expected
):
    df = table(spark, "a bigint, b bigint", records)
    checks = {"completeness": data_quality.completeness(df, ["a", "b", "absent"])}
    assert data_quality.score(df, checks).first().score_completeness == expected


def test_scores_custom_checks_and_counts_repeated_null_keys_as_duplicates(spark):
    df = table(spark, "id string", [(None,), (None,), ("a",)])
    checks = {
        "uniqueness": data_quality.uniqueness(["id"]),
        "named": data_quality.pass_rate(F.col("id") == "a"),
    }
    scores_df = data_quality.score(df, checks, {"uniqueness": 1, "named": 1})
    assert rows(scores_df) == [(3, 66.67, 33.33, 50)]


@pytest.mark.parametrize(
    ("dimensions", "weights", "expected"),
    [
        (DIMENSIONS, None, 92.25),
        (DIMENSIONS, {}, 92.25),
        (["completeness", "validity"], None, 90),
        (DIMENSIONS, {"validity": 3, "consistency": 1}, 82.5),
        (DIMENSIONS, {"unheard of": 1}, 0),
    ],
)
def test_composite_weights_are_renormalised(spark, dimensions, weights, expected):
    scores_df = make_scores_df(spark, **dict(zip(DIMENSIONS, [100, 80, 90, 100, 95])))
    assert (
        scores_df.select(data_quality.composite_score(dimensions, weights)).first()[0]
        == expected
    )


def test_reports_issues_only_for_scores_strictly_below_threshold(spark):
    scores_df = make_scores_df(
        spark, completeness=70, validity=95, consistency=None, timeliness=94.25
    )
    assert dict(
        data_quality.issues(scores_df).select("dimension", "message").collect()
    ) == {
        "completeness": "Completeness below threshold (70.0% < 95.0%; gap: 25.0%)",
        "validity": None,
        "consistency": None,
        "timeliness": "Timeliness below threshold (94.2% < 95.0%; gap: 0.75%)",
    }


def test_out_of_range_readings_lower_validity(spark):
    records = [reading(n, temperature_c=95 if n < 5 else 999) for n in range(10)]
    scores_df = data_quality.score_domains(
        {"sensor": make_feed_df(spark, SENSOR, records)}
    )
    assert rows(scores_df) == [("sensor", 10, 100, 50, 100, 100, 100, 87.5)]


def test_chart_defaults_unscored_dimensions_to_zero(spark):
    chart_df = reports.quality_dimensions(make_scores_df(spark, validity=80), "sensor")
    assert dict(chart_df.collect()) == {**dict.fromkeys(DIMENSIONS, 0), "validity": 80}


def test_outlier_counts_are_exact_for_approximate_iqr_bounds(spark, odd_dir):
    values_by_sensor = (
        run_reference_sql(odd_dir, "sensor_values")
        .to_pandas()
        .groupby("sensor")["value"]
    )
    outlier_stats = approx_iqr_outliers(spark, odd_dir).collect()
    assert {row.sensor for row in outlier_stats} == set(SENSOR_RANGES)
    for row in outlier_stats:
        sensor_values = values_by_sensor.get_group(row.sensor)
        assert_near_rank(row.q1, sensor_values, 0.25)
        assert_near_rank(row.q3, sensor_values, 0.75)
        is_outlier = ~sensor_values.between(row.lower_fence, row.upper_fence)
        assert (row.value_count, row.outlier_count) == (
            len(sensor_values),
            is_outlier.sum(),
        )


def test_quantile_profiles_cover_all_raw_values_per_line(spark, odd_dir):
    raw_pdf = run_reference_sql(odd_dir, "typed_readings").to_pandas()
    grouped_values = (
        raw_pdf.melt("line_id", list(SENSOR_RANGES))
        .dropna()
        .groupby(["line_id", "variable"])
    )
    profile = approx_sensor_quantiles(spark, odd_dir).collect()
    assert {
        row[:2]: row.value_count for row in profile
    } == grouped_values.size().to_dict()
    for row in profile:
        for estimate, quantile in zip(row[3:], (0.25, 0.5, 0.75, 0.99), strict=True):
            assert_near_rank(
                estimate, grouped_values.get_group(row[:2])["value"], quantile
            )


def test_control_limits_use_in_range_values_from_running_state(spark, odd_dir):
    counts = Counter(
        (row["line_id"], sensor)
        for row in run_reference_sql(odd_dir, "silver_sensor").to_pylist()
        for sensor in SENSOR_RANGES
        if row["line_id"]
        and row["machine_state"] == "Running"
        and row[f"_{sensor}_valid"]
    )
    limits = sensor_control_limits(spark, odd_dir).collect()
    assert {row[:2]: row.value_count for row in limits} == {
        k: n for k, n in counts.items() if n > 1
    }
    for row in limits:
        assert row.lower_limit == row.center - 3 * row.sigma
        assert row.upper_limit == row.center + 3 * row.sigma


def test_distinct_key_estimates_are_accurate_for_small_feeds_with_null_keys(plant):
    estimates = {
        row.domain: row
        for row in approx_key_uniqueness(plant.spark, plant.data_dir).collect()
    }
    for feed in FEEDS:
        keys = plant.raw(feed).select(*feed.key).collect()
        estimate = estimates[feed.domain]
        assert estimate.row_count == len(keys)
        assert estimate.distinct_keys == pytest.approx(len(set(keys)), abs=2)
        assert estimate.uniqueness_pct == pytest.approx(
            100 * estimate.distinct_keys / len(keys)
        )


def test_large_duplicated_feed_has_50_percent_uniqueness(spark):
    duplicated_df = spark.range(2_000_000).selectExpr(
        "concat('O', id DIV 2) AS order_id"
    )
    estimate = diagnostics.estimate_key_uniqueness(duplicated_df, ERP).first()
    assert estimate.uniqueness_pct == pytest.approx(50, rel=0.02)
