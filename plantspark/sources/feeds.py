"""Names, schemas and keys of the feeds that a plant delivers."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.config import SENSOR_RANGES
from plantspark.functions.clock import parse_time, to_utc
from plantspark.functions.numeric import nan_to_null
from plantspark.operators.tables import quoted

# Sequence number giving a row's arrival order within its feed. Unique and non-null, but may have gaps.
INGEST_SEQ = "ingest_seq"

# Strings that represent a missing value in CSV.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

TIME_TYPES = ("timestamp_ntz", "date")


@dataclass(frozen=True)
class Feed:
    """Schema and metadata for one record type.

    `domain` names its bronze and silver tables, and `name` its raw file. `key` is the business key,
    though sources do send duplicates. A `sequenced` feed also has an `ingest_seq` column.
    """

    domain: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    sequenced: bool = False

    @property
    def all_columns(self) -> dict[str, str]:
        return (
            {INGEST_SEQ: "bigint", **self.columns}
            if self.sequenced
            else dict(self.columns)
        )

    @property
    def schema(self) -> str:
        return to_schema_ddl(self.all_columns)

    def columns_of(self, *types: str) -> list[str]:
        return [name for name, dtype in self.columns.items() if dtype in types]

    def check_columns(self, actual_cols: Collection[str], source: object) -> None:
        """Raise if a source is missing a declared column, which Spark would otherwise read as all null."""
        if missing := [name for name in self.columns if name not in actual_cols]:
            raise ValueError(f"{source} lacks the columns {', '.join(missing)}")

    def check_files(self, columns_by_file: Mapping[str, Collection[str]]) -> None:
        """Validate each file's columns. In a sequenced feed, either all files or none must have `ingest_seq`."""
        has_ingest_seq = self.sequenced and any(
            INGEST_SEQ in columns for columns in columns_by_file.values()
        )
        for path, columns in columns_by_file.items():
            self.check_columns(columns, path)
            if has_ingest_seq and INGEST_SEQ not in columns:
                raise ValueError(
                    f"{path} lacks {INGEST_SEQ}, which other files of its feed have"
                )


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


SENSOR = Feed(
    domain="sensor",
    name="sensor_readings",
    columns={
        "timestamp": "timestamp_ntz",
        "line_id": "string",
        "machine_state": "string",
        **dict.fromkeys(SENSOR_RANGES, "double"),
        "is_anomaly_flag": "boolean",
    },
    key=("timestamp", "line_id"),
    sequenced=True,
)

MACHINE_STATE = Feed(
    domain="machine_state",
    name="machine_states",
    columns={
        "event_id": "string",
        "line_id": "string",
        "machine_state": "string",
        "event_timestamp": "timestamp_ntz",
        "end_timestamp": "timestamp_ntz",
        "duration_min": "double",
    },
    key=("event_id",),
    sequenced=True,
)

QUALITY = Feed(
    domain="quality",
    name="quality_inspections",
    columns={
        "inspection_id": "string",
        "timestamp": "timestamp_ntz",
        "line_id": "string",
        "shift": "string",
        "total_inspected": "bigint",
        "passed": "bigint",
        "failed": "bigint",
        "scrap_count": "bigint",
        "rework_count": "bigint",
        "first_pass_yield": "double",
        "scrap_rate": "double",
        "defect_category": "string",
    },
    key=("inspection_id",),
)

MAINTENANCE = Feed(
    domain="maintenance",
    name="maintenance_records",
    columns={
        "work_order_id": "string",
        "line_id": "string",
        "maintenance_type": "string",
        "failure_category": "string",
        "start_timestamp": "timestamp_ntz",
        "end_timestamp": "timestamp_ntz",
        "duration_hr": "double",
        "technicians": "bigint",
        "parts_replaced": "boolean",
        "resolution_note": "string",
        "downtime_caused": "boolean",
    },
    key=("work_order_id",),
)

ERP = Feed(
    domain="erp",
    name="erp_production_orders",
    columns={
        "order_id": "string",
        "line_id": "string",
        "order_date": "date",
        "product_type": "string",
        "batch_id": "string",
        "planned_units": "bigint",
        "actual_units": "bigint",
        "attainment_pct": "double",
        "shift": "string",
    },
    key=("order_id",),
)

# The five feeds processed through the bronze, silver and gold layers.
FEEDS = (SENSOR, MACHINE_STATE, QUALITY, MAINTENANCE, ERP)
FEEDS_BY_DOMAIN = {feed.domain: feed for feed in FEEDS}

MAINTENANCE_UPDATES = replace(MAINTENANCE, name="maintenance_updates", sequenced=True)

ERP_RELOAD = replace(ERP, name="erp_orders_reload")

LOGGER_LINES = Feed(
    domain="logger_line",
    name="sensor_csv_lines",
    columns={"file_name": "string", "raw_text": "string"},
    key=(INGEST_SEQ,),
    sequenced=True,
)

MESSAGES = Feed(
    domain="message",
    name="sensor_messages",
    columns={
        "message_seq": "bigint",
        "received_at": "timestamp_ntz",
        "topic": "string",
        "payload": "string",
    },
    key=("message_seq",),
)

QUESTIONS = Feed(
    domain="question",
    name="maintenance_questions",
    columns={
        "question_id": "bigint",
        "asked_at": "timestamp_ntz",
        "line_id": "string",
        "question": "string",
    },
    key=("question_id",),
)


def parse_times(
    df: DataFrame, feed: Feed, strict: bool = True, only: Collection[str] | None = None
) -> DataFrame:
    """Convert the feed's time columns from strings or zoned timestamps to their declared types, in UTC.

    `only` limits the conversion to the given columns. Missing values become null.
    Malformed strings fail the job if `strict` is set, and become null otherwise.
    """
    parsed_cols = {}
    for name, actual_type in df.dtypes:
        declared_type = feed.columns.get(name)
        if (
            declared_type in TIME_TYPES
            and actual_type != declared_type
            and (only is None or name in only)
        ):
            value = F.col(name)
            convert = {"string": parse_time, "timestamp": to_utc}.get(
                actual_type, F.col
            )
            parsed_cols[name] = convert(name).cast(declared_type)
            if strict and actual_type == "string":
                source_suffix = (
                    [F.lit(" in "), "_source_file"]
                    if "_source_file" in df.columns
                    else []
                )
                error = F.raise_error(
                    F.concat(
                        F.lit(f"malformed {feed.name}.{name}: "), value, *source_suffix
                    )
                )
                parsed_cols[name] = F.coalesce(
                    parsed_cols[name], F.when(~value.isin(*MISSING_TOKENS), error)
                )
    return df.withColumns(parsed_cols) if parsed_cols else df


def validate_times(df: DataFrame, feed: Feed) -> None:
    """Fail fast on malformed date or timestamp strings, scanning only those columns."""
    if string_cols := [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and feed.columns.get(name) in TIME_TYPES
    ]:
        parse_times(df, feed).select(string_cols).write.format("noop").mode(
            "append"
        ).save()


def require_arrival(df: DataFrame, feed: Feed) -> DataFrame:
    """Fail the job if `ingest_seq` is missing or null in a sequenced feed.

    Merges and streams compare it across deliveries, so they cannot derive it from a single delivery.
    """
    if not feed.sequenced:
        return df
    error_message = f"every row of {feed.name} needs {INGEST_SEQ}, a unique number in order of arrival"
    if INGEST_SEQ not in df.columns:
        raise ValueError(error_message)
    return df.withColumn(
        INGEST_SEQ, F.coalesce(INGEST_SEQ, F.raise_error(error_message))
    )


def conform(df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the time columns of a raw or bronze table and replace NaN with null."""
    double_cols = {
        name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    return parse_times(df, feed).withColumns(double_cols)
