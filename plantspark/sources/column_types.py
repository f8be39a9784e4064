"""Cast data from typed files to the feed's declared schema, regardless of which tool wrote them.

Exporters infer types from the data. A count with nulls becomes a double, a boolean becomes a small
integer, and an all-null column can get any type, so schemas often differ between files of one feed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StringType,
)

from plantspark.functions.clock import to_utc
from plantspark.operators.tables import quoted
from plantspark.sources.deliveries import file_path
from plantspark.sources.feeds import MISSING_TOKENS, TIME_TYPES, Feed, parse_times

# Source types that the cleaning step can convert to a date or timestamp.
_TIME_SOURCE_TYPES = ("string", "timestamp", *TIME_TYPES)


def _is_missing(value: Column, actual_type: DataType) -> Column:
    if isinstance(actual_type, StringType):
        return value.isNull() | value.isin(*MISSING_TOKENS)
    return (
        value.isNull() | F.isnan(value)
        if isinstance(actual_type, FloatType | DoubleType)
        else value.isNull()
    )


def _try_cast_lossless(
    value: Column, actual_type: DataType, declared_type: str
) -> Column:
    """Cast `value` to the declared type, returning null if that type cannot represent it."""
    if declared_type == "string" and isinstance(actual_type, AtomicType):
        return value.cast(declared_type)
    if declared_type in TIME_TYPES or not isinstance(
        actual_type, StringType | NumericType
    ):
        return F.lit(None).cast(declared_type)
    if isinstance(actual_type, StringType):
        return (
            F.regexp_replace(value, "[.]0*$", "")
            if declared_type == "bigint"
            else value
        ).try_cast(declared_type)
    converted = value.try_cast(declared_type)
    if declared_type == "double":
        return converted
    return F.when(
        value.isin(0, 1) if declared_type == "boolean" else converted == value,
        converted,
    )


def cast_to_feed_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast a DataFrame read directly from files to the feed's schema.

    Date and timestamp columns are left to the cleaning step if it supports their source type.
    A value that does not fit its declared type, such as 12.5 units, fails the job with an error naming its file.
    """
    cast_exprs = {}
    for field in df.schema:
        actual_type = field.dataType.simpleString()
        declared_type = feed.all_columns.get(field.name, actual_type)
        if declared_type == actual_type or (
            declared_type in TIME_TYPES and actual_type in _TIME_SOURCE_TYPES
        ):
            continue
        value = F.col(field.name)
        error_template = f"%s has %s in {field.name}, which is no {declared_type}"
        error = F.raise_error(
            F.format_string(error_template, file_path(), value.cast("string"))
        )
        converted = F.coalesce(
            _try_cast_lossless(value, field.dataType, declared_type), error
        )
        cast_exprs[field.name] = F.when(~_is_missing(value, field.dataType), converted)
    return df.withColumns(cast_exprs) if cast_exprs else df


def cast_to_string(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Cast the columns in `names` (lowercase) to strings, with timestamps in UTC and nested values as JSON."""

    def to_string(name: str, dtype: str) -> Column:
        if dtype.startswith(("array", "map", "struct")):
            return F.to_json(quoted(name))
        return (
            to_utc(name.replace("`", "``"))
            if dtype == "timestamp"
            else F.col(quoted(name))
        ).cast("string")

    return df.withColumns(
        {
            name: to_string(name, dtype)
            for name, dtype in df.dtypes
            if name.lower() in names
        }
    )


def unify_column_types(dfs: Sequence[DataFrame], feed: Feed) -> list[DataFrame]:
    """Resolve type conflicts between DataFrames of one feed so they can be unioned without data loss.

    A date or timestamp gets its declared type unless some input has it as a string, which may be malformed.
    An added column stays numeric if it is numeric in every input. All other conflicting columns become strings.
    """
    types_by_col: dict[str, set[DataType]] = defaultdict(set)
    for field in (
        field for df in dfs for field in df.schema if field.dataType != NullType()
    ):
        types_by_col[field.name.lower()].add(field.dataType)
    if not (
        conflicts := {
            name
            for name, dtypes in types_by_col.items()
            if len({dtype.simpleString() for dtype in dtypes}) > 1
        }
    ):
        return list(dfs)
    numeric_cols = {
        name
        for name in conflicts
        if all(isinstance(dtype, NumericType) for dtype in types_by_col[name])
    }
    time_cols = {
        name
        for name in conflicts & set(feed.columns_of(*TIME_TYPES))
        if StringType() not in types_by_col[name]
    }
    return [
        cast_to_string(
            parse_times(df, feed, only=time_cols), conflicts - numeric_cols - time_cols
        )
        for df in dfs
    ]
