"""Test that an as-of join deduplicates points without buffering them in memory."""

import re

import pytest

from plantspark.operators.asof import asof_join
from tests.large_loads import get_executed_plan
from tests.tables import at, table


@pytest.mark.parametrize("layout", ["whole", "blocks"])
@pytest.mark.parametrize("ahead", [False, True])
def test_deduplicates_points_without_aggregation(sessions, layout, ahead):
    spark = sessions[layout]
    minutes = range(0, 180, 5)
    points_df = table(
        spark,
        "line string, time timestamp_ntz",
        3 * [("A", at(minute)) for minute in minutes],
    )
    events_df = table(spark, "line string, start timestamp_ntz", [("A", at(60))])
    joined_df = asof_join(
        points_df,
        events_df,
        ["line"],
        "time",
        "start",
        {"match": "start"},
        distinct=True,
        ahead=ahead,
    )

    assert not re.search(
        r"Aggregate\(keys?=\[[^\]]*match#", get_executed_plan(joined_df)
    )
    expected = [
        ("A", at(minute), at(60) if (minute < 60) == ahead else None)
        for minute in minutes
    ]
    assert list(map(tuple, joined_df.orderBy("time").collect())) == expected
