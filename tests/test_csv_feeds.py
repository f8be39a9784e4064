"""Tests for reading and writing raw CSV, using synthetic corrupt records."""

import gzip
import math
from datetime import date

import pytest
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from plantspark.sources.feeds import ERP, MACHINE_STATE, MAINTENANCE, Feed, parse_times
from tests.tables import at, column, rows, table

GAUGE_FEED = Feed(
    "gauge",
    "gauges",
    {"at": "timestamp_ntz", "name": "string", "count": "bigint", "level": "double"},
    key=("name",),
    sequenced=True,
)

texts = (
    st.none()
    | st.text(' a,"\\\n\r\t\0#\ufeffé😀')
    | st.sampled_from(["NA", "null", "NaN"])
)

work_orders = st.fixed_dictionaries(
    {
        "work_order_id": texts,
        "start_timestamp": st.none() | st.datetimes(),
        "duration_hr": st.none() | st.floats(),
        "technicians": st.none() | st.integers(-(2**63), 2**63 - 1),
        "parts_replaced": st.none() | st.booleans(),
        "resolution_note": texts,
    }
)


@pytest.mark.parametrize(
    "text",
    [
        "2026-01-05 garbage",
        "2026",
        "2026-01",
        "2026-01-05 1",
        "2026-01-05 08:00:00 PST",
        "2026-02-30",
        "2026-01-05-05",
        "2026-01-05 08:00:00+25:00",
    ],
)
def test_rejects_malformed_dates_and_timestamps(spark, text):
    for feed, name in ((GAUGE_FEED, "at"), (ERP, "order_date")):
        with pytest.raises(
            SparkRuntimeException, match=f"malformed {feed.name}.{name}"
        ):
            parse_times(table(spark, f"{name} string", [(text,)]), feed).collect()


def test_converts_timezone_aware_timestamps_to_utc(sessions):
    spark = sessions["blocks"]
    timestamps = [
        "2026-01-05T13:30:00+05:30",
        "2026-01-05T08:00:00.0Z",
        "2026-01-04 23:00-09",
        "2026-01-05 07:30:00-0030",
    ]
    assert rows(
        parse_times(table(spark, "at string", zip(timestamps)), GAUGE_FEED).distinct()
    ) == [(at(480),)]
    assert rows(
        parse_times(table(spark, "order_date string", zip(timestamps)), ERP).distinct()
    ) == [(date(2026, 1, 5),)]
    assert rows(
        parse_times(
            spark.sql("SELECT TIMESTAMP '2026-01-05 08:00:00Z' AS at"), GAUGE_FEED
        )
    ) == [(at(480),)]
