"""Silver and gold layer tests covering hand-calculated cases and non-default options."""

from dataclasses import replace
from datetime import date

import pytest

from plantspark.config import DEFAULT_CONFIG
from plantspark.plans import features, gold, kpis, silver
from plantspark.sources.feeds import ERP, MACHINE_STATE, MAINTENANCE, SENSOR
from tests.tables import column, make_feed_df, make_state_period, reading, rows

MONDAY = date(2026, 1, 5)
TUESDAY = date(2026, 1, 6)


def readings(spark, *records):
    return silver.clean_sensor(make_feed_df(spark, SENSOR, records))


def states(spark, *records, **options):
    return silver.clean_machine_state(
        make_feed_df(spark, MACHINE_STATE, records), **options
    )


def test_deduplication_keeps_first_reading_even_if_invalid(spark):
    cleaned_df = readings(spark, reading(0, temperature_c=999), reading(0), reading(1))
    result_df = cleaned_df.select(
        "ingest_seq", "temperature_c", "_is_valid", "_duplicate_dropped"
    )
    assert rows(result_df) == [(0, 999, False, 1), (2, 95, True, 1)]


@pytest.mark.parametrize("layout", ["whole", "ranges"])
def test_nulls_are_forward_filled_with_median_fallback_and_stay_invalid(
    sessions, layout
):
    values = [None, 10, None, None, 30]
    records = [
        reading(90 * step, temperature_c=value) for step, value in enumerate(values)
    ]
    cleaned_rows = readings(sessions[layout], *records).orderBy("timestamp").collect()
    assert [row.temperature_c for row in cleaned_rows] == [20, 10, 10, 10, 30]
    assert [row["_is_valid"] for row in cleaned_rows] == [
        value is not None for value in values
    ]


@pytest.mark.parametrize(
    ("nested", "overlaps"),
    [(False, [False, True, False, False]), (True, [False, True, True, True])],
)
def test_overlap_check_uses_only_previous_period_unless_nested_is_enabled(
    spark, nested, overlaps
):
    periods = [
        make_state_period("Idle", *span)
        for span in [(0, 100), (10, 20), (30, 40), (40, 50)]
    ]
    assert column(states(spark, *periods, nested=nested), "_overlap") == overlaps


def test_oee_is_product_of_availability_performance_and_quality(spark):
    states_df = states(
        spark,
        make_state_period("Running", 0, 180),
        make_state_period("Unplanned Downtime", 180, 240),
        make_state_period("Idle", 1440, 1500),
    )
    readings_df = readings(spark, reading(0), reading(3000))
    assert rows(gold.oee_daily(readings_df, states_df)) == [
        ("A", MONDAY, 0.75, 0.8, 0.948, 0.5688),
        ("A", TUESDAY, 1.0, 0.0, 0.948, 0.0),
    ]
    low_throughput_config = replace(
        DEFAULT_CONFIG, ideal_throughput=50, baseline_quality=1
    )
    assert rows(gold.oee_daily(readings_df, states_df, low_throughput_config))[0] == (
        "A",
        MONDAY,
        0.75,
        1,
        1,
        0.75,
    )


def test_oee_by_shift_uses_configured_shift_hours(spark):
    config = replace(
        DEFAULT_CONFIG, day_shift_start=1, evening_shift_start=2, night_shift_start=24
    )
    readings_df = silver.clean_sensor(
        make_feed_df(spark, SENSOR, [reading(70)]), config
    )
    shifts_df = kpis.oee_by_shift(
        readings_df, states(spark, make_state_period("Running", 30, 130)), config
    )
    assert rows(shifts_df.select("shift", "running_min", "performance")) == [
        ("Day", 60, 0.8),
        ("Evening", 10, 0),
        ("Night", 30, 0),
    ]


@pytest.mark.parametrize(
    "settings",
    [{"day_shift_start": 15}, {"yield_range": (1, 0)}, {"ideal_throughput": 0}],
)
def test_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="must"):
        replace(DEFAULT_CONFIG, **settings)


def test_availability_optionally_splits_periods_at_midnight(spark):
    states_df = states(
        spark,
        make_state_period("Running", 1380, 1620),
        make_state_period("Unplanned Downtime", 1620, 1680, end_timestamp=None),
    )
    assert rows(gold.availability_daily(states_df)) == [
        ("A", MONDAY, 1),
        ("A", TUESDAY, 0),
    ]
    split_df = gold.availability_daily(states_df, split_at_midnight=True)
    assert rows(split_df) == [("A", MONDAY, 1), ("A", TUESDAY, 0.75)]


def test_performance_includes_invalid_readings_unless_valid_only(spark):
    readings_df = readings(spark, reading(0), reading(1, throughput_units_hr=-266))
    assert rows(gold.performance_daily(readings_df)) == [("A", MONDAY, -1)]
    assert rows(gold.performance_daily(readings_df, valid_only=True)) == [
        ("A", MONDAY, 0.8)
    ]


@pytest.mark.parametrize(
    ("failures", "expected"), [(2, (10, 2, 5, 1, 0.8333)), (0, (10, 2, 10, 0, 1))]
)
def test_reliability_with_and_without_failures(spark, failures, expected):
    downtime_periods = [
        make_state_period("Unplanned Downtime", 800 + n, 801 + n)
        for n in range(failures)
    ]
    states_df = states(
        spark,
        make_state_period("Running", 0, 600),
        make_state_period("Maintenance Mode", 600, 720),
        *downtime_periods
    )
    assert rows(gold.reliability_kpis(states_df)) == [("A", failures, *expected)]


def test_downtime_includes_overlapping_periods_unless_valid_only(spark):
    states_df = states(
        spark,
        make_state_period("Idle", 0, 30),
        make_state_period("Idle", 10, 20),
        make_state_period("Running", 30, 40),
    )
    assert rows(kpis.downtime_breakdown(states_df)) == [("A", "Idle", 40)]
    assert rows(kpis.downtime_breakdown(states_df, valid_only=True)) == [
        ("A", "Idle", 30)
    ]


def test_attainment_assigns_late_december_to_week_one_of_calendar_or_iso_year(spark):
    order = {
        "line_id": "A",
        "planned_units": 100,
        "actual_units": 90,
        "attainment_pct": 90,
    }
    records = [
        {**order, "order_date": day} for day in (date(2024, 1, 1), date(2024, 12, 30))
    ]
    orders_df = silver.clean_erp(make_feed_df(spark, ERP, records))
    assert rows(gold.production_attainment(orders_df)) == [("A", 2024, 1, 200, 180, 90)]
    assert column(
        gold.production_attainment(orders_df, iso_year=True), "year", "year"
    ) == [2024, 2025]


def test_maintenance_ratio_excludes_emergency_work_orders(spark):
    work_orders = (
        [("A", "Corrective")]
        + [("A", "Preventive")] * 3
        + [("A", "Emergency"), ("B", "Emergency")]
    )
    records = [
        {
            "work_order_id": "W",
            "line_id": line_id,
            "maintenance_type": maintenance_type,
            "duration_hr": 1,
        }
        for line_id, maintenance_type in work_orders
    ]
    summary_df = gold.maintenance_summary(
        silver.clean_maintenance(make_feed_df(spark, MAINTENANCE, records))
    )
    assert rows(kpis.corrective_vs_preventive(summary_df)) == [
        ("A", 1, 3, 1, 25, 75),
        ("B", 0, 0, 1, None, None),
    ]


def test_rolling_stddev_returns_to_exactly_zero_after_large_spike(spark):
    constant_readings = [
        reading(7 * step, vibration_mm_s=0.1) for step in range(1, 250)
    ]
    cleaned_df = readings(spark, reading(0, vibration_mm_s=1e15), *constant_readings)
    last_row = features.rolling_vibration(cleaned_df).orderBy("timestamp").collect()[-1]
    assert last_row[2:] == (0.1, 0, 0.1, 0, 0.1, 0)
