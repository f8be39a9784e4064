"""Reporting tables for the operations, reliability and data-quality dashboard pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantspark.config import DEFAULT_CONFIG, PlantConfig
from plantspark.functions.flags import null_to_false
from plantspark.functions.numeric import round_half_even, format_decimal, total
from plantspark.operators.ranking import share_of_total, value_ranks
from plantspark.operators.tables import union_by_name
from plantspark.plans.data_quality import DIMENSIONS, score_column


def _mean_or_zero(col_name: str) -> Column:
    return F.zeroifnull(F.avg(col_name))


def operations_overview(
    oee_daily: DataFrame, production_attainment: DataFrame
) -> DataFrame:
    """Return one row with mean OEE, availability and performance over all line-days, and mean attainment."""
    return union_by_name([oee_daily, production_attainment]).agg(
        _mean_or_zero("oee").alias("overall_oee"),
        _mean_or_zero("availability").alias("overall_availability"),
        _mean_or_zero("performance").alias("overall_performance"),
        _mean_or_zero("attainment_pct").alias("avg_attainment_pct"),
    )


def kpi_trends(
    oee_daily: DataFrame,
    production_attainment: DataFrame,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return daily OEE, daily availability and weekly attainment in long format, with their targets."""
    daily = (
        oee_daily.withColumn("period", F.col("date").cast("string"))
        .unpivot(["line_id", "period"], ["oee", "availability"], "metric", "value")
        .withColumn(
            "target", F.when(F.col("metric") == "oee", float(config.oee_target))
        )
    )
    weekly = production_attainment.select(
        F.lit("attainment_pct").alias("metric"),
        "line_id",
        F.format_string("%04d-W%02d", "year", "week").alias("period"),
        F.col("attainment_pct").alias("value"),
        F.lit(float(config.attainment_target)).alias("target"),
    )
    return weekly.unionByName(daily)


def downtime_by_category(downtime_breakdown: DataFrame) -> DataFrame:
    """Sum downtime per state across all lines, with each state's share of the rounded hours."""
    per_state = (
        downtime_breakdown.groupBy("machine_state")
        .agg(F.sum("total_downtime_min").alias("total_downtime_min"))
        .withColumn("hours", round_half_even(F.expr("total_downtime_min / 60"), 1))
    )
    return per_state.withColumn("share", share_of_total(per_state, "hours"))


def fleet_reliability(reliability: DataFrame) -> DataFrame:
    """Return one row with mean MTBF, MTTR and availability across lines, and the total failure count."""
    return reliability.agg(
        *(
            _mean_or_zero(name).alias(f"avg_{name}")
            for name in ("mtbf_hr", "mttr_hr", "availability")
        ),
        total("n_failure_events").alias("total_failures"),
    )


def reliability_ranking(reliability: DataFrame) -> DataFrame:
    """Format the reliability table for display, ranking lines with failures by ascending MTBF."""
    has_failed = F.expr("n_failure_events > 0")
    ranks = value_ranks(reliability.filter(has_failed), "mtbf_hr")
    return reliability.join(ranks, "mtbf_hr", "left").select(
        "line_id",
        "mtbf_hr",
        "mttr_hr",
        "n_failure_events",
        F.concat(format_decimal(F.col("availability") * 100), F.lit("%")).alias(
            "availability_text"
        ),
        F.when(has_failed, F.col("rank").cast("int")).alias("risk_rank"),
    )


def maintenance_mix(maintenance_summary: DataFrame) -> DataFrame:
    """Count work orders per type across all lines, with each type's share."""
    per_type = maintenance_summary.groupBy("maintenance_type").agg(
        F.sum("work_order_count").alias("work_order_count")
    )
    return per_type.withColumn("share", share_of_total(per_type, "work_order_count"))


def work_order_table(maintenance_summary: DataFrame) -> DataFrame:
    """Return the count and mean duration of work orders per line and type."""
    return maintenance_summary.select(
        "line_id", "maintenance_type", "work_order_count", "avg_duration_hr"
    )


def platform_quality(
    scores: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank domains by ascending score, check each against the target and add the overall status to every row.

    Unpartitioned windows are safe here because the score table has only one row per feed.
    """
    global_window = Window.partitionBy()
    rank_window = Window.orderBy(F.asc_nulls_last("composite_score"), "domain")
    meets_target = null_to_false(F.col("composite_score") >= config.score_target)
    # Average in whole hundredths so floating-point error cannot push an on-target mean below the target.
    platform_score = (
        F.avg(F.expr("rint(composite_score * 100)")).over(global_window) / 100
    )
    status = F.when(platform_score >= config.score_target, "Reliable").otherwise(
        "Needs attention"
    )
    return scores.select(
        "domain",
        "composite_score",
        F.row_number().over(rank_window).alias("position"),
        meets_target.alias("meets_target"),
        platform_score.alias("platform_score"),
        status.alias("status"),
        F.count("*").over(global_window).alias("domains_assessed"),
        F.count_if(meets_target).over(global_window).alias("domains_on_target"),
    )


def quality_dimensions(scores: DataFrame, domain: str) -> DataFrame:
    """Unpivot one domain's scores into (dimension, score) rows. Missing score columns default to 0."""
    dimension_cols = {
        dimension: (
            F.col(name)
            if (name := score_column(dimension)) in scores.columns
            else F.lit(0.0)
        )
        for dimension in DIMENSIONS
    }
    return (
        scores.filter(F.col("domain") == domain)
        .withColumns(dimension_cols)
        .unpivot([], list(DIMENSIONS), "dimension", "score")
    )
