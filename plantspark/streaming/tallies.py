"""Streaming jobs that maintain aggregates per line and period, including arbitrarily late data."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.config import VIBRATION
from plantspark.functions import moments
from plantspark.functions.clock import HOUR, floor_time
from plantspark.functions.flags import all_in_range, in_range, is_one_of, all_not_null
from plantspark.incremental.gold import YIELD
from plantspark.operators.tables import union_by_name
from plantspark.plans import gold
from plantspark.plans.data_quality import required_columns, score_column
from plantspark.plans.silver import clean_quality
from plantspark.sources.feeds import QUALITY, SENSOR, conform
from plantspark.sources.scratch import materialize
from plantspark.sources.store import Table
from plantspark.streaming.job import StreamJob


class IncrementalAggregationJob(StreamJob):
    """Aggregates each micro-batch, merges it with the stored aggregates and upserts the result."""

    @abstractmethod
    def aggregate(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate a single micro-batch into the target table's schema."""

    @abstractmethod
    def combine(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return merged aggregates for the keys in `new_df`. `existing_df` may cover only some of them."""

    def merge(self, batch_df: DataFrame) -> None:
        updates_df = self.aggregate(batch_df)
        if self.table.name in self.store:
            new_df = materialize(updates_df)
            updates_df = self.combine(new_df, self.store.look_up(self.table, new_df))
        self.store.upsert(self.table, updates_df)

    def summed(
        self, new_df: DataFrame, existing_df: DataFrame, *columns: str
    ) -> DataFrame:
        grouped = union_by_name([new_df, existing_df]).groupBy(*self.table.keys)
        return grouped.agg(*(F.sum(name).alias(name) for name in columns))


class QualityKpis(IncrementalAggregationJob):
    """Keeps the gold table of daily yield and scrap up to date."""

    table = YIELD
    feeds = (QUALITY,)

    def transform(self, inspections_df: DataFrame) -> DataFrame:
        return clean_quality(inspections_df, self.config)

    def aggregate(self, batch_df: DataFrame) -> DataFrame:
        return gold.quality_kpis(batch_df)

    def combine(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return gold.with_yield_rates(
            self.summed(new_df, existing_df, *gold.INSPECTION_TOTALS)
        )


class QualityMonitor(IncrementalAggregationJob):
    """Computes hourly data quality scores for each line's raw readings and flags hours below a threshold."""

    table = Table(
        "sensor_quality_hourly", ("line_id", "hour_start", "date"), bucket_by=("date",)
    )
    feeds = (SENSOR,)

    # Maps each quality dimension to the count column its score is computed from.
    _passes = {
        "completeness": "filled_cells",
        "validity": "rows_in_range",
        "consistency": "known_states",
    }

    def transform(self, readings_df: DataFrame) -> DataFrame:
        return (
            conform(readings_df, SENSOR)
            .filter(all_not_null("line_id", "timestamp"))
            .withColumns(
                {
                    "hour_start": floor_time("timestamp", HOUR),
                    "date": F.to_date("timestamp"),
                }
            )
        )

    def aggregate(self, batch_df: DataFrame) -> DataFrame:
        config = self.config
        non_null_count_sql = " + ".join(
            f"count({name})" for name in required_columns(SENSOR.domain, config)
        )
        counts_df = batch_df.groupBy(*self.table.keys).agg(
            F.count("*").alias("row_count"),
            F.expr(non_null_count_sql).alias("filled_cells"),
            F.count_if(all_in_range(config.sensor_ranges)).alias("rows_in_range"),
            F.count_if(is_one_of("machine_state", config.machine_states)).alias(
                "known_states"
            ),
        )
        return self._scored(counts_df)

    def combine(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return self._scored(
            self.summed(new_df, existing_df, "row_count", *self._passes.values())
        )

    def result(self) -> DataFrame:
        return super().result().drop("date", *self._passes.values())

    def _scored(self, counts_df: DataFrame) -> DataFrame:
        checks_per_row = {
            "completeness": len(required_columns(SENSOR.domain, self.config))
        }
        scores = {
            score_column(name): F.expr(
                f"100 * {count_column} / (row_count * {checks_per_row.get(name, 1)})"
            )
            for name, count_column in self._passes.items()
        }
        issue_conditions = (
            f"{score_column(name)} < {self.config.threshold(name)}"
            for name in self._passes
        )
        return counts_df.withColumns(scores).withColumn(
            "is_issue", F.expr(" OR ".join(issue_conditions))
        )


class VibrationWindows(IncrementalAggregationJob):
    """Maintains statistics of in-range vibration over one-hour windows that slide every 15 minutes."""

    table = Table(
        "vibration_windows", ("line_id", "window_start", "date"), bucket_by=("date",)
    )
    feeds = (SENSOR,)

    def transform(self, readings_df: DataFrame) -> DataFrame:
        is_in_range = in_range(VIBRATION, self.config.sensor_ranges[VIBRATION])
        valid_df = readings_df.filter(
            all_not_null("line_id", "timestamp") & is_in_range
        )
        return valid_df.select("line_id", "timestamp", VIBRATION)

    def aggregate(self, batch_df: DataFrame) -> DataFrame:
        windows_df = batch_df.groupBy(
            "line_id", F.window("timestamp", "1 hour", "15 minutes")
        ).agg(
            moments.summarise(VIBRATION).alias("summary"),
            F.max(VIBRATION).alias("vib_max"),
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        return self._published(windows_df.withColumns(bounds))

    def combine(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        keys = list(self.table.keys)
        existing_stats_df = existing_df.selectExpr(
            *keys, "summary AS saved_summary", "vib_max AS saved_max"
        )
        merged_columns = {
            "summary": moments.merge("saved_summary", "summary"),
            "vib_max": F.greatest("saved_max", "vib_max"),
        }
        return self._published(
            new_df.join(existing_stats_df, keys, "left").withColumns(merged_columns)
        )

    def result(self) -> DataFrame:
        return super().result().drop("summary", "date")

    @staticmethod
    def _published(windows_df: DataFrame) -> DataFrame:
        return windows_df.select(
            "line_id",
            "window_start",
            "window_end",
            moments.size("summary").alias("reading_count"),
            moments.mean("summary").alias("vib_mean"),
            moments.sample_std("summary").alias("vib_std"),
            "vib_max",
            "summary",
            F.to_date("window_start").alias("date"),
        )
