"""Diagnostics that break down data-quality scores by column, rule, key and value."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.config import DEFAULT_CONFIG, PlantConfig
from plantspark.functions.flags import all_not_null
from plantspark.functions.hashing import short_hash
from plantspark.functions.numeric import percent, total
from plantspark.operators.fill import fill_gaps, filled
from plantspark.operators.tables import union_by_name
from plantspark.plans.data_quality import required_columns
from plantspark.plans.sensor_statistics import sensor_values
from plantspark.sources.feeds import INGEST_SEQ, SENSOR, Feed, conform

# Keys are hash-partitioned across 2**6 HyperLogLog sketches of 2**12 registers each, so no single
# task merges them all. The combined estimate has a standard error of about 0.2%.
_SHARD_BITS = 6
_SKETCH_BITS = 12


def _count_check_failures(
    domain: str, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Return each check's `name`, failed row count and pass percentage, computed in one scan."""
    failure_counts = (F.count_if(~check).alias(name) for name, check in checks.items())
    return (
        df.agg(
            F.lit(domain).alias("domain"),
            F.count("*").alias("row_count"),
            *failure_counts,
        )
        .unpivot(["domain", "row_count"], list(checks), "name", "failed")
        .select(
            "domain",
            "name",
            "row_count",
            "failed",
            percent(F.expr("row_count - failed"), "row_count"),
        )
    )


def completeness_by_column(
    silver_tables: Mapping[str, DataFrame], config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the missing values per required column in each domain's silver table."""
    return union_by_name(
        _count_check_failures(
            domain,
            df,
            {name: all_not_null(name) for name in required_columns(domain, config)},
        )
        for domain, df in silver_tables.items()
    ).toDF("domain", "column_name", "row_count", "missing_count", "completeness_pct")


def pass_rate_by_rule(silver_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the failed row count and pass rate per validation flag in each domain's silver table."""

    def get_rules(df: DataFrame) -> dict[str, Column]:
        flags = {
            name[1:]: F.col(name)
            for name, dtype in df.dtypes
            if name[0] == "_" and dtype == "boolean"
        }
        if "overlap" in flags:
            flags["no_overlap"] = ~flags.pop("overlap")
        return flags

    rates = union_by_name(
        _count_check_failures(domain, df, get_rules(df))
        for domain, df in silver_tables.items()
    )
    return rates.toDF("domain", "rule", "row_count", "failed_count", "pass_pct")


def duplicate_key_stats(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count a feed's distinct keys, duplicate keys and conflicting keys (duplicates whose rows differ).

    Exact duplicates suggest a double load. Conflicting ones suggest corrections or reused IDs.
    """
    key_stats = (
        conform(raw_df, feed)
        .withColumn("_content", short_hash(list(feed.columns)))
        .groupBy(*feed.key)
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(_content) < max(_content) AS conflicting"),
        )
    )
    return key_stats.agg(
        F.lit(feed.domain).alias("domain"),
        total("copies").alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.expr("count_if(copies > 1) AS repeated_keys"),
        F.count_if("conflicting").alias("conflicting_keys"),
    ).withColumn("uniqueness_pct", percent("distinct_keys", "row_count"))


def estimate_key_uniqueness(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count a feed's rows and estimate its distinct keys with HyperLogLog, without shuffling the keys."""
    key_hash = short_hash(feed.key)
    shards = raw_df.groupBy(F.shiftright(key_hash, 64 - _SHARD_BITS)).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key_hash, _SKETCH_BITS)).alias("keys"),
    )
    return shards.agg(
        F.lit(feed.domain).alias("domain"),
        total("rows").alias("row_count"),
        F.least(total("keys"), total("rows")).alias("distinct_keys"),
    ).withColumn("uniqueness_pct", percent("distinct_keys", "row_count"))


def imputed_values(
    raw_readings: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per missing measurement filled during cleaning, with its imputed value."""
    keyed_readings = conform(raw_readings, SENSOR).filter(
        all_not_null("line_id", "timestamp")
    )
    imputed = fill_gaps(
        keyed_readings, ["line_id"], "timestamp", INGEST_SEQ, config.measurements
    ).withColumns(
        {m: F.when(F.isnull(m), F.col(filled(m))) for m in config.measurements}
    )
    return sensor_values(imputed, config, INGEST_SEQ, "line_id", "timestamp")
