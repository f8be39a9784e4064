"""Synthetic sensor history that exceeds lowered size thresholds, and helpers for inspecting writes."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from plantspark.session import MAX_BLOCK_ROWS, MIN_FILE_ROWS
from plantspark.sources.feeds import SENSOR
from tests.tables import make_feed_df, reading


def make_large_sensor_history(spark: SparkSession) -> DataFrame:
    """Build three days of readings for six lines, with missing values, duplicates and null line IDs or timestamps."""
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set(MAX_BLOCK_ROWS.key, 200)
    session.conf.set(MIN_FILE_ROWS.key, 1)
    keys = [(minute, f"L{n}") for minute in range(0, 4320, 20) for n in range(6)]
    records = [
        reading(
            minute,
            line_id=line,
            power_kw=(
                float(rng.randrange(300)) if minute and rng.random() < 0.7 else None
            ),
        )
        for minute, line in keys + rng.sample(keys, 40)
    ]
    return make_feed_df(
        session,
        SENSOR,
        records + 2 * [reading(5, line_id=None), reading(5, timestamp=None)],
    )


def capture_writes(monkeypatch: pytest.MonkeyPatch) -> list[tuple[str, DataFrame]]:
    """Return a list that records the table name and DataFrame of every subsequent Parquet write."""
    writes = []

    def record_write(writer, path, original_write=DataFrameWriter.parquet, **options):
        get_executed_plan(writer._df)
        writes.append((Path(path).parent.name, writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return writes


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_first_write_plan(writes: list[tuple[str, DataFrame]], table_name: str) -> str:
    return get_executed_plan(
        next(df for name, df in writes if name.endswith(table_name))
    )
