"""Parse JSON messages from gateways, which report timestamps in several formats."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.sources import feeds
from plantspark.sources.logger_lines import DATE_TIME_PATTERN

# Payload schema: a sensor reading without its anomaly flag.
PAYLOAD_FIELDS = {
    name: dtype
    for name, dtype in feeds.SENSOR.columns.items()
    if name != "is_anomaly_flag"
}

_ZONED_TIME_PATTERN = rf"^({DATE_TIME_PATTERN})(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"

# Valid range of epoch milliseconds, covering the years 1 to 9999.
_EPOCH_MILLIS_RANGE = "BETWEEN -62135596800000 AND 253402300799999"

# The parser reports corrupt records in this column. The random name avoids collisions with payload fields.
_CORRUPT_RECORD_COLUMN = f"_{uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# The parser rejects numbers with over 1,000 digits, even in fields it ignores. This pattern skips string
# literals and finds digit sequences longer than a double can distinguish, so they can be truncated.
_EXCESS_DIGITS_PATTERN = r'("(?:[^"\\]++|\\.)*+"?)|(\d{1,330}+)\d*+'


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse the JSON `payload` into columns, with the timestamp in UTC, and add a `malformed` flag.

    Missing and null fields become null, duplicate keys take the last value, and unknown fields are always
    ignored. A message is malformed if it is not a single JSON object, a field has the wrong type or its
    timestamp cannot be parsed; all its parsed columns are then null. Ranges and labels are not validated.
    """
    sanitized_payload = F.regexp_replace("payload", _EXCESS_DIGITS_PATTERN, "$1$2")
    json_text = F.when(F.octet_length("payload") > 1000, sanitized_payload).otherwise(
        F.col("payload")
    )
    json_schema = feeds.to_schema_ddl(
        {**dict.fromkeys(PAYLOAD_FIELDS, "variant"), _CORRUPT_RECORD_COLUMN: "string"}
    )
    parsed_df = messages.withColumn("_text", json_text).withColumn(
        "_json", F.from_json("_text", json_schema, _STRICT_JSON_OPTIONS)
    )
    # The parser stops after the first JSON value, so check for trailing content. There is none if the payload
    # ends at its first closing brace, or if a second parse reaches a sentinel appended after it.
    sentinel = "string(xxhash64(payload))"
    is_single_object = rf"""payload RLIKE r'^\s*\{{' AND _json.{_CORRUPT_RECORD_COLUMN} IS NULL
                      AND (payload RLIKE r'^[^}}]*+\}}\z'
                           OR get_json_object('[' || _text || ',' || {sentinel} || ']', '$[1]') = {sentinel})"""

    json_type_cols = {
        f"_kind_{c}": F.schema_of_variant(f"_json.{c}") for c in PAYLOAD_FIELDS
    }
    all_fields_valid = " AND ".join(
        f"({c} IS NOT NULL OR coalesce(_kind_{c}, 'VOID') = 'VOID')"
        for c in PAYLOAD_FIELDS
    )
    return (
        parsed_df.withColumns(json_type_cols)
        .withColumns({c: F.expr(_typed_field_sql(c)) for c in PAYLOAD_FIELDS})
        .withColumn(
            "malformed",
            F.expr(f"({is_single_object} AND {all_fields_valid}) IS NOT TRUE"),
        )
        .selectExpr(
            *messages.columns,
            *(f"if(malformed, NULL, {c}) AS {c}" for c in PAYLOAD_FIELDS),
            "malformed",
        )
    )


def _get_field_sql(name: str, dtype: str) -> str:
    return f"try_variant_get(_json.{name}, '$', '{dtype}')"


def _typed_field_sql(name: str) -> str:
    """Build a SQL expression for a field's typed value, which is null if the field has the wrong JSON type."""
    type_col = f"_kind_{name}"
    string_value = _get_field_sql(name, "string")
    if PAYLOAD_FIELDS[name] == "string":
        return f"if({type_col} = 'STRING', {string_value}, NULL)"
    if PAYLOAD_FIELDS[name] == "double":
        return f"if({type_col} RLIKE '^(BIGINT|DECIMAL|DOUBLE)', {_get_field_sql(name, 'double')}, NULL)"

    epoch_millis = _get_field_sql(name, "bigint")
    local_timestamp = f"try_cast(regexp_extract({string_value}, r'{_ZONED_TIME_PATTERN}', 1) AS TIMESTAMP_NTZ)"
    offset_text = (
        f"nullif(regexp_extract({string_value}, r'{_ZONED_TIME_PATTERN}', 2), '')"
    )
    utc_offset = (
        f"coalesce(CAST({offset_text} AS INTERVAL HOUR TO MINUTE), INTERVAL '0' MINUTE)"
    )
    return f"""CASE WHEN {type_col} = 'STRING' THEN {local_timestamp} - {utc_offset}
                    WHEN {type_col} = 'BIGINT' AND {epoch_millis} {_EPOCH_MILLIS_RANGE}
                    THEN TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.001' SECOND * {epoch_millis} END"""
