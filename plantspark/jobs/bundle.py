"""The seven KPI families, served from the stored tables for dashboards and export."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantspark.config import DEFAULT_CONFIG, PlantConfig
from plantspark.operators.tables import union_by_name
from plantspark.parallel import run_concurrently
from plantspark.plans import kpis, reports
from plantspark.plans.data_quality import score_domains
from plantspark.plans.gold import empty_gold, reliability_kpis
from plantspark.plans.silver import empty_silver
from plantspark.sources.csv_feeds import write_csv
from plantspark.sources.feeds import ERP, MACHINE_STATE, SENSOR
from plantspark.sources.layers import Layer, snapshot

KPI_FAMILIES = (
    "reliability",
    "oee_daily",
    "quality_daily",
    "maintenance",
    "production",
    "downtime",
    "quality_scores",
)


class KpiBundle:
    """Exposes each KPI family as a DataFrame. A missing source yields an empty one with the same schema.

    All families read from a snapshot of the run that was current when the bundle was created.
    """

    def __init__(
        self,
        spark: SparkSession,
        gold_folder: str,
        silver_folder: str,
        config: PlantConfig = DEFAULT_CONFIG,
    ) -> None:
        self._spark = spark
        self._silver, self._gold = snapshot(
            Layer(spark, silver_folder), Layer(spark, gold_folder)
        )
        self._config = config

    @cached_property
    def reliability(self) -> DataFrame:
        """The gold reliability table or, if missing, KPIs computed from all silver states, valid or not."""
        stored_df = self._gold.read("reliability_kpis")
        return (
            reliability_kpis(self._states, valid_only=False)
            if stored_df is None
            else stored_df
        )

    @cached_property
    def oee_daily(self) -> DataFrame:
        return self._gold_table("oee_daily")

    @cached_property
    def quality_daily(self) -> DataFrame:
        return self._gold_table("quality_kpis")

    @cached_property
    def maintenance(self) -> DataFrame:
        return self._gold_table("maintenance_summary")

    @cached_property
    def production(self) -> DataFrame:
        return self._gold_table("production_attainment")

    @cached_property
    def downtime(self) -> DataFrame:
        return kpis.downtime_breakdown(self._states, self._config)

    @cached_property
    def quality_scores(self) -> DataFrame:
        if (stored_df := self._gold.read("quality_scores")) is not None:
            return stored_df
        scores_df = score_domains(
            {ERP.domain: empty_silver(self._spark, ERP.domain)}, self._config
        )
        return scores_df.withColumn(
            "assessed_at", F.lit(None).cast("timestamp_ntz")
        ).filter("false")

    def families(self) -> dict[str, DataFrame]:
        return run_concurrently(
            self._spark, {name: partial(getattr, self, name) for name in KPI_FAMILIES}
        )

    def sizes(self) -> DataFrame:
        """Return the row count and distinct line count of each family."""
        return union_by_name(
            df.agg(
                F.lit(name).alias("family"),
                F.count("*").alias("row_count"),
                F.expr(
                    "count(DISTINCT line_id)" if "line_id" in df.columns else "0L"
                ).alias("line_count"),
            )
            for name, df in self.families().items()
        )

    def reports(self) -> dict[str, DataFrame]:
        """Return the tables for the operations, reliability and data-quality dashboard pages."""
        config = self._config
        return {
            "operations_overview": reports.operations_overview(
                self.oee_daily, self.production
            ),
            "kpi_trends": reports.kpi_trends(self.oee_daily, self.production, config),
            "oee_summary": kpis.oee_summary(self.oee_daily),
            "quality_summary": kpis.quality_summary(self.quality_daily),
            "production_summary": kpis.production_summary(self.production),
            "downtime_by_category": reports.downtime_by_category(self.downtime),
            "fleet_reliability": reports.fleet_reliability(self.reliability),
            "reliability_ranking": reports.reliability_ranking(self.reliability),
            "maintenance_mix": reports.maintenance_mix(self.maintenance),
            "corrective_vs_preventive": kpis.corrective_vs_preventive(
                self.maintenance, config
            ),
            "work_order_table": reports.work_order_table(self.maintenance),
            "platform_quality": reports.platform_quality(self.quality_scores, config),
            "quality_dimensions": reports.quality_dimensions(
                self.quality_scores, SENSOR.domain
            ),
        }

    @cached_property
    def _states(self) -> DataFrame:
        stored_df = self._silver.read(MACHINE_STATE.domain)
        return (
            empty_silver(self._spark, MACHINE_STATE.domain)
            if stored_df is None
            else stored_df
        )

    def _gold_table(self, name: str) -> DataFrame:
        stored_df = self._gold.read(name)
        return empty_gold(self._spark, name) if stored_df is None else stored_df


def export_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "parquet",
) -> None:
    """Write each table to `<folder>/<name>.parquet` or `.csv`, overwriting any previous export."""
    writers = {
        "parquet": lambda name, df: df.write.parquet(
            Layer(spark, folder).path(name), "overwrite"
        ),
        "csv": lambda name, df: write_csv(df, f"{folder}/{name}.csv"),
    }
    write = writers[file_format]
    run_concurrently(
        spark, {name: partial(write, name, df) for name, df in tables.items()}
    )
