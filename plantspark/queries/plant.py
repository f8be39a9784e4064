"""Accessors for the raw, silver and gold tables that queries use as input."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plantspark.config import DEFAULT_CONFIG, THROUGHPUT
from plantspark.plans import gold, silver
from plantspark.plans.data_quality import score_domains
from plantspark.sources import feeds
from plantspark.sources.feeds import Feed, parse_times
from plantspark.sources.layers import Lake
from plantspark.sources.parquet_feeds import read_parquet
from plantspark.sources.scratch import scratch_path


@dataclass(frozen=True)
class Plant:
    """The feeds in `data_dir`, and their silver and gold tables derived on demand."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def lake(self) -> Lake:
        """A temporary lake for the tables that a query writes."""
        return Lake(self.spark, scratch_path(self.spark, "lake"))

    def raw(self, feed: Feed) -> DataFrame:
        records = read_parquet(self.spark, f"{self.data_dir}/{feed.name}.parquet", feed)
        return parse_times(records.select(*feed.all_columns), feed)

    def raw_tables(self) -> dict[str, DataFrame]:
        return {feed.domain: self.raw(feed) for feed in feeds.FEEDS}

    def silver(self, feed: Feed) -> DataFrame:
        return silver.CLEANERS[feed.domain](self.raw(feed), DEFAULT_CONFIG)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {feed.domain: self.silver(feed) for feed in feeds.FEEDS}

    def readings(self, *measurements: str, fill: bool = True) -> DataFrame:
        """Return silver readings with the given measurements, or all measurements by default."""
        config = DEFAULT_CONFIG.only(*measurements) if measurements else DEFAULT_CONFIG
        unused_cols = [
            m for m in DEFAULT_CONFIG.measurements if m not in config.measurements
        ]
        return silver.clean_sensor(
            self.raw(feeds.SENSOR).drop(*unused_cols), config, fill
        )

    def states(self) -> DataFrame:
        return self.silver(feeds.MACHINE_STATE)

    def inspections(self) -> DataFrame:
        return self.silver(feeds.QUALITY)

    def work_orders(self) -> DataFrame:
        return self.silver(feeds.MAINTENANCE)

    def orders(self) -> DataFrame:
        return self.silver(feeds.ERP)

    def oee_daily(self) -> DataFrame:
        return gold.oee_daily(self.readings(THROUGHPUT), self.states())

    def reliability_kpis(self) -> DataFrame:
        return gold.reliability_kpis(self.states())

    def quality_kpis(self) -> DataFrame:
        return gold.quality_kpis(self.inspections())

    def maintenance_summary(self) -> DataFrame:
        return gold.maintenance_summary(self.work_orders())

    def production_attainment(self) -> DataFrame:
        return gold.production_attainment(self.orders())

    def scores(self, *feeds_to_score: Feed) -> DataFrame:
        return score_domains(
            {feed.domain: self.silver(feed) for feed in feeds_to_score}
        )
