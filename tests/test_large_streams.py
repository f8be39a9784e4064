"""Test that a large micro-batch is partitioned using row counts that were already computed."""

from plantspark import streaming
from plantspark.plans import gold, silver
from plantspark.sources.feeds import MACHINE_STATE
from plantspark.sources.layers import Layer
from tests.comparison import assert_same_rows
from tests.large_loads import (
    get_first_write_plan,
    make_large_sensor_history,
    capture_writes,
)
from tests.tables import make_feed_df, make_state_period


def test_large_batch_is_not_rescanned_for_range_partition_sampling(
    spark, tmp_path, monkeypatch
):
    history_df = make_large_sensor_history(spark)
    writes = capture_writes(monkeypatch)
    session = history_df.sparkSession
    readings_df = history_df.withColumn("throughput_units_hr", history_df.power_kw / 4)
    running_periods = (
        make_state_period("Running", start, start + 60, line_id=f"L{n}")
        for start in (0, 1440, 2880)
        for n in range(6)
    )
    states_df = make_feed_df(session, MACHINE_STATE, running_periods)
    oee_df = streaming.OeeDaily(Layer(session, str(tmp_path))).replay(
        str(tmp_path / "inbox"), [readings_df], [states_df]
    )

    assert (
        "rangepartitioning" not in (plan := get_first_write_plan(writes, "sensor"))
        and "hashpartitioning(_w" not in plan
    )
    assert_same_rows(
        oee_df,
        gold.oee_daily(
            silver.clean_sensor(readings_df), silver.clean_machine_state(states_df)
        ),
    )
