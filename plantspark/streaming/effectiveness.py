"""Streaming jobs that update reliability and OEE incrementally, matching the result of a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.config import THROUGHPUT
from plantspark.incremental import gold
from plantspark.incremental.readings import merge_readings
from plantspark.incremental.states import merge_states
from plantspark.operators.tables import union_by_name
from plantspark.parallel import run_concurrently
from plantspark.sources.feeds import INGEST_SEQ, MACHINE_STATE, SENSOR
from plantspark.sources.scratch import materialize
from plantspark.streaming.job import StreamJob


class Reliability(StreamJob):
    """Maintains the gold table of MTBF, MTTR and availability.

    A late-arriving state period can change the validity of the next one, and the totals are updated to match.
    """

    table = gold.RELIABILITY
    feeds = (MACHINE_STATE,)

    def merge(self, batch_df: DataFrame) -> None:
        changes = merge_states(self.store, batch_df, self.config)
        gold.refresh_reliability(self.store, changes, self.store)


class OeeDaily(StreamJob):
    """Maintains the gold table of daily OEE from readings and state periods.

    Both feeds go through one query, so the table has a single writer. Either feed may run ahead of the other.
    """

    table = gold.OEE
    feeds = (SENSOR, MACHINE_STATE)

    _reading_columns = (INGEST_SEQ, "timestamp", "line_id", "machine_state", THROUGHPUT)

    def transform(self, readings_df: DataFrame, states_df: DataFrame) -> DataFrame:
        return union_by_name(
            [
                readings_df.select(
                    *self._reading_columns, F.lit(True).alias("is_reading")
                ),
                states_df.withColumn("is_reading", F.lit(False)),
            ]
        )

    def merge(self, batch_df: DataFrame) -> None:
        store, config = self.store, self.config
        readings_df = batch_df.filter("is_reading").select(*self._reading_columns)
        states_df = batch_df.filter("NOT is_reading").select(*MACHINE_STATE.all_columns)
        changes = run_concurrently(
            store.spark,
            {
                "readings": lambda: self._merge_performance(readings_df),
                "states": lambda: merge_states(store, materialize(states_df), config),
            },
        )
        gold.refresh_oee(store, changes.values(), store, config)

    def _merge_performance(self, readings_df: DataFrame) -> DataFrame:
        changes = merge_readings(self.store, readings_df, self.config.only(THROUGHPUT))
        return gold.merge_performance(self.store, changes, self.config)
