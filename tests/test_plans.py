"""Tests for the physical plan properties that keep queries fast on large tables."""

import re

import pytest
from plantspark.queries.catalog import QUERIES


@pytest.fixture
def plan_of(sessions, odd_dir, capsys):
    def explain(name, layout="whole"):
        QUERIES[name](sessions[layout], odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "asof_state",
        "time_delta",
        "state_time_spine",
        "rolling_vibration",
        "inspection_conditions",
        "failure_work_order_match",
        "dq_raw_sensor_by_line",
    ],
)
def test_large_lines_are_sorted_in_blocks_without_cross_joins_or_python_udfs(
    plan_of, name
):
    plan = plan_of(name, "blocks")
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan)
    # A window partitioned only by line_id must be ordered by block, i.e. run over block summaries.
    window_sort_keys = re.findall(r"windowspecdefinition\(line_id#\d+, (\w+)", plan)
    assert set(window_sort_keys) <= {"_block", "_hour"}


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("downtime_breakdown")
    assert (
        "ReadSchema: struct<line_id:string,machine_state:string,duration_min:double>"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(line_id\).*In\(machine_state", plan)


def test_deduplication_and_fill_share_one_shuffle_and_prune_unused_measurements(
    plan_of,
):
    plan = plan_of("throughput_trend")
    assert len(re.findall(r"hashpartitioning\(line_id#\d+, \d+\)", plan)) == 1
    assert "temperature_c" not in plan
