"""Helpers for building and inspecting small test tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plantspark.sources.feeds import INGEST_SEQ, Feed

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_READING = {
    "line_id": "A",
    "machine_state": "Running",
    "temperature_c": 95.0,
    "pressure_bar": 4.0,
    "vibration_mm_s": 3.0,
    "power_kw": 120.0,
    "throughput_units_hr": 76.0,
}


def at(minutes: float) -> datetime:
    """Return the timestamp `minutes` after midnight on Monday, 2026-01-05."""
    return datetime(2026, 1, 5) + timedelta(minutes=minutes)


def make_arrow_table(
    columns: Mapping[str, str], records: Iterable[Mapping]
) -> pa.Table:
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(list(records), schema)


def make_table_with_overrides(
    feed: Feed, record: Mapping, **overrides: Sequence
) -> pa.Table:
    """Build a one-row Arrow table for a feed. Overrides replace or add columns, with types inferred from their values."""
    base_table = make_arrow_table(feed.columns, [record])
    return pa.table(dict(zip(base_table.column_names, base_table.columns)) | overrides)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    columns = dict(field.split() for field in schema.split(","))
    records = (dict(zip(columns, row, strict=True)) for row in rows)
    return spark.createDataFrame(
        make_arrow_table(columns, records), StructType.fromDDL(schema)
    )


def make_feed_df(
    spark: SparkSession, feed: Feed, records: Iterable[Mapping]
) -> DataFrame:
    """Build a feed DataFrame from records in ingestion order. Missing columns default to null."""
    sequenced_records = (
        {INGEST_SEQ: seq, **record} for seq, record in enumerate(records)
    )
    return spark.createDataFrame(
        make_arrow_table(feed.all_columns, sequenced_records),
        StructType.fromDDL(feed.schema),
    )


def reading(minute: float, **values: object) -> dict:
    return {**DEFAULT_READING, "timestamp": at(minute), **values}


def make_state_period(state: str, start: float, end: float, **values: object) -> dict:
    return {
        "event_id": f"E{start}",
        "line_id": "A",
        "machine_state": state,
        "event_timestamp": at(start),
        "end_timestamp": at(end),
        "duration_min": end - start,
        **values,
    }


def column(df: DataFrame, name: str, order: str = INGEST_SEQ) -> list:
    return [row[name] for row in df.orderBy(order).collect()]


def rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)
