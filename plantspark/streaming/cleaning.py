"""Streaming jobs that clean incoming records. Output is append-only, so written rows are never updated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.functions.clock import HOUR, period_index
from plantspark.functions.flags import all_not_null
from plantspark.jobs.ingest import parse_unique_messages
from plantspark.operators.dedup import deduplicate_by_timestamp, keep_first
from plantspark.operators.tables import union_by_name, semi_join, anti_join
from plantspark.operators.timeline import RunningMax, Timeline
from plantspark.plans.silver import flag_readings
from plantspark.sources.feeds import INGEST_SEQ, MESSAGES, SENSOR, conform
from plantspark.sources.scratch import materialize
from plantspark.sources.store import Table
from plantspark.streaming.job import StreamJob


class MessageIngest(StreamJob):
    """Writes each gateway message exactly once, to either the readings table or the quarantine table."""

    table = Table("gateway_readings", partition="date")
    quarantine = Table("quarantine", partition="date")
    feeds = (MESSAGES,)

    def transform(self, messages_df: DataFrame) -> DataFrame:
        # A redelivered message keeps its first `received_at`, so the original is in the same date partition.
        return messages_df.withColumn("date", F.to_date("received_at"))

    def merge(self, batch_df: DataFrame) -> None:
        existing_keys_df = union_by_name(
            self.store.near(table, batch_df).select(*MESSAGES.key)
            for table in (self.table, self.quarantine)
        )
        parsed_df, quarantined_df = parse_unique_messages(
            anti_join(batch_df, existing_keys_df, MESSAGES.key)
        )
        self.store.append(self.table, parsed_df)
        self.store.append(self.quarantine, quarantined_df)

    def result(self) -> DataFrame:
        return super().result().drop("topic", "date")


class SensorDedup(StreamJob):
    """Deduplicates readings by timestamp and line, keeping the first arrival and adding a validity flag."""

    table = Table("first_readings", partition="date", bucket_by=("line_id",))
    feeds = (SENSOR,)

    def transform(self, readings_df: DataFrame) -> DataFrame:
        flagged_df = flag_readings(conform(readings_df, SENSOR), self.config)
        return flagged_df.select(
            *readings_df.columns, "_is_valid", F.to_date("timestamp").alias("date")
        )

    def merge(self, batch_df: DataFrame) -> None:
        hour = period_index("timestamp", HOUR).alias("hour")
        affected_hours_df = materialize(
            batch_df.select("line_id", "date", hour).distinct()
        )
        existing_df = self.store.near(self.table, affected_hours_df, like=batch_df)
        existing_keys_df = semi_join(
            existing_df.select(*SENSOR.key, hour),
            affected_hours_df,
            ["line_id", "hour"],
        )
        # Existing keys get a null ingest sequence, so they sort first and their incoming duplicates are dropped.
        combined_df = union_by_name(
            [batch_df, materialize(existing_keys_df.select(*SENSOR.key))]
        )
        has_key = all_not_null(*SENSOR.key)
        null_key_df = keep_first(
            combined_df.filter(~has_key), SENSOR.key, INGEST_SEQ
        ).hint("rebalance", "date")
        deduped_df = deduplicate_by_timestamp(
            combined_df.filter(has_key),
            ["line_id"],
            "timestamp",
            INGEST_SEQ,
            in_order=True,
        ).result()
        self.store.append(
            self.table,
            union_by_name([null_key_df, deduped_df]).filter(all_not_null(INGEST_SEQ)),
            clustered=True,
        )

    def result(self) -> DataFrame:
        return super().result().drop("date")


class ForwardFill(StreamJob):
    """Forward-fills null measurements with the latest value received so far for the line.

    The source reading (the donor) must not be newer than the one being filled, so late data may stay
    null. Timestamp ties between donors go to the first arrival. Batches must be in arrival order.
    """

    table = Table("filled_readings")
    donors = Table("donors", ("line_id",), bucket_by=("line_id",))
    feeds = (SENSOR,)

    def transform(self, readings_df: DataFrame) -> DataFrame:
        columns = [INGEST_SEQ, "timestamp", "line_id", *self.config.measurements]
        return conform(readings_df, SENSOR).select(*columns)

    def merge(self, batch_df: DataFrame) -> None:
        has_key = all_not_null("line_id", "timestamp")
        readings_df = batch_df.filter(has_key)
        latest_aggs = {
            f"saved_{m}": F.max(self._offer(m)) for m in self.config.measurements
        }
        latest_df = readings_df.groupBy("line_id").agg(
            *(expr.alias(name) for name, expr in latest_aggs.items())
        )
        state_df = self.store.near(self.donors, latest_df)

        null_key_df = batch_df.filter(~has_key).withColumn("filled_count", F.lit(0))
        self.store.append(
            self.table,
            union_by_name([null_key_df, self._filled(readings_df, state_df)]),
        )
        donors_by_line = union_by_name(
            [latest_df, semi_join(state_df, latest_df, ["line_id"])]
        ).groupBy("line_id")
        self.store.upsert(
            self.donors,
            donors_by_line.agg(*(F.max(name).alias(name) for name in latest_aggs)),
        )

    @staticmethod
    def _offer(measurement: str) -> Column:
        """Build a struct whose maximum is the preferred donor, or null if the measurement is null."""
        donor_expr = (
            f"struct(timestamp, ~{INGEST_SEQ} AS priority, {measurement} AS value)"
        )
        return F.expr(f"if({measurement} IS NULL, NULL, {donor_expr})")

    def _filled(self, readings_df: DataFrame, state_df: DataFrame) -> DataFrame:
        measurements = self.config.measurements
        donor_template = "greatest(donor_{0}, saved_{0})"
        fill_template = f"if({{0}} IS NULL AND {donor_template}.timestamp <= timestamp, {donor_template}.value, NULL)"
        filled_count = " + ".join(f"int(gift_{m} IS NOT NULL)" for m in measurements)
        return (
            Timeline.by_number(readings_df, ["line_id"], INGEST_SEQ)
            .scan({f"donor_{m}": RunningMax(self._offer(m)) for m in measurements})
            .result()
            .join(state_df, "line_id", "left")
            .withColumns(
                {f"gift_{m}": F.expr(fill_template.format(m)) for m in measurements}
            )
            .withColumns({m: F.coalesce(m, f"gift_{m}") for m in measurements})
            .selectExpr(*readings_df.columns, f"{filled_count} AS filled_count")
        )
