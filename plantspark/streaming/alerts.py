"""Streaming jobs for control room monitoring: out-of-range alerts and current line status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.functions.clock import (
    MINUTE,
    elapsed_time,
    period_index,
    seconds_interval,
)
from plantspark.functions.flags import in_range, all_not_null
from plantspark.operators.intervals import assign_episode_ids
from plantspark.operators.tables import union_by_name, semi_join
from plantspark.plans.sensor_statistics import sensor_values
from plantspark.sources.feeds import INGEST_SEQ, SENSOR, conform
from plantspark.sources.scratch import materialize
from plantspark.sources.store import Table
from plantspark.streaming.job import StreamJob


class RangeAlerts(StreamJob):
    """Maintains one alert per episode of out-of-range values for each line and sensor.

    Breaches at most ten minutes apart form an episode, regardless of the readings between them.
    A late-arriving breach can extend an episode or merge two, and the superseded alerts are deleted.
    """

    table = Table(
        "range_alerts", ("line_id", "sensor", "first_at", "end_date"), "end_date"
    )
    feeds = (SENSOR,)
    max_gap = 10 * MINUTE

    def transform(self, readings_df: DataFrame) -> DataFrame:
        breach_columns = {
            m: F.when(~in_range(m, bounds), F.col(m))
            for m, bounds in self.config.sensor_ranges.items()
        }
        keyed_df = conform(readings_df, SENSOR).filter(
            all_not_null("line_id", "timestamp")
        )
        return sensor_values(
            keyed_df.withColumns(breach_columns), self.config, "line_id", "timestamp"
        )

    def merge(self, batch_df: DataFrame) -> None:
        series_keys = ["line_id", "sensor"]
        partials_df = materialize(
            batch_df.groupBy(
                *series_keys, period_index("timestamp", self.max_gap).alias("period")
            ).agg(
                F.min("timestamp").alias("first_at"),
                F.max("timestamp").alias("last_at"),
                F.count("*").alias("breach_count"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.lit(None).cast("date").alias("end_date"),
            )
        )
        min_end_date = partials_df.select(
            F.to_date(F.min("first_at") - seconds_interval(self.max_gap))
        ).scalar()
        recent_alerts_df = self.store.read(self.table.name, like=partials_df).filter(
            F.col("end_date") >= min_end_date
        )

        intervals_df = union_by_name(
            [partials_df, semi_join(recent_alerts_df, partials_df, series_keys)]
        )
        is_existing = "period IS NULL"
        episodes_df = materialize(
            assign_episode_ids(
                intervals_df, series_keys, "first_at", "last_at", self.max_gap
            )
            .groupBy(*series_keys, "episode")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("breach_count").alias("breach_count"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                F.to_date(F.max("last_at")).alias("end_date"),
                F.expr(
                    f"collect_list(if({is_existing}, struct(first_at, end_date), NULL)) AS absorbed"
                ),
                F.expr(f"NOT bool_and({is_existing}) AS changed"),
            )
            .filter("changed")
        )
        superseded_df = episodes_df.select(*series_keys, F.inline("absorbed"))
        self.store.replace(
            self.table,
            superseded_df,
            episodes_df.drop("episode", "absorbed", "changed"),
        )

    def result(self) -> DataFrame:
        return super().result().drop("end_date")


class LineStatus(StreamJob):
    """Maintains the latest reading for each line, breaking timestamp ties by earliest arrival.

    The state is one row per line, held in Spark's state store between micro-batches.
    """

    table = Table("line_status", ("line_id",))
    feeds = (SENSOR,)
    output_mode = "update"

    def transform(self, readings_df: DataFrame) -> DataFrame:
        reading = F.struct(
            INGEST_SEQ, "timestamp", "machine_state", *self.config.measurements
        )
        return (
            conform(readings_df, SENSOR)
            .filter(all_not_null("line_id", "timestamp"))
            .groupBy("line_id")
            .agg(
                F.max_by(
                    reading, F.struct("timestamp", F.bitwise_not(INGEST_SEQ))
                ).alias("newest")
            )
            .select("line_id", "newest.*")
        )

    def merge(self, batch_df: DataFrame) -> None:
        self.store.upsert(self.table, batch_df)

    def result(self) -> DataFrame:
        """Return the status table with each line's lag behind the latest reading across all lines."""
        status_df = super().result()
        return (
            status_df.withColumn("now", status_df.select(F.max("timestamp")).scalar())
            .withColumn("stale_seconds", elapsed_time("timestamp", "now"))
            .drop("now")
        )
