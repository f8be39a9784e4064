"""Parse each CSV line of a logger file independently, so a malformed line cannot corrupt the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.sources import feeds
from plantspark.sources.feeds import MISSING_TOKENS

# Matches a timestamp such as 2026-01-05 08:00:00, with a space or T separator and optional fractional seconds.
DATE_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"

# Accepted format for each type. Spark's casts alone are far too permissive.
_TYPE_PATTERNS = {
    "timestamp_ntz": DATE_TIME_PATTERN,
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": r"(?i:true|false)",
}

# Matches one field and its trailing comma. The field is either quoted, with inner quotes doubled, or unquoted.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'


def parse_logger_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_text` into the sensor feed's columns and add a `malformed` flag.

    Blank lines and headers are skipped. A record with the wrong field count or an unparseable value
    is malformed, and all its parsed columns are null. Ranges and labels are not validated.
    """
    columns = feeds.SENSOR.columns
    missing_tokens_sql = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    records = lines.filter(
        ~F.col("raw_text").rlike(r'^(\s*\z|("timestamp"|timestamp)(,|\z))')
    )
    terminated_line = F.concat("raw_text", F.lit(","))
    split_df = records.withColumns(
        {
            "_fields": F.regexp_extract_all(
                terminated_line, F.lit(rf"\G{_CSV_FIELD_PATTERN}")
            ),
            "_complete": terminated_line.rlike(
                rf"^(?:{_CSV_FIELD_PATTERN}){{{len(columns)}}}\z"
            ),
        }
    )

    def unquote_field_sql(index: int) -> str:
        field = f"get(_fields, {index})"
        unescaped = (
            f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
        )
        return f"""if(startswith({field}, '"'), {unescaped}, {field})"""

    def cast_field_sql(name: str) -> str:
        text_col, dtype = f"_text_{name}", columns[name]
        if dtype == "string":
            return f"if({text_col} IN ({missing_tokens_sql}), NULL, {text_col})"
        return rf"if({text_col} RLIKE r'^ *{_TYPE_PATTERNS[dtype]} *\z', try_cast({text_col} AS {dtype}), NULL)"

    all_fields_valid = " AND ".join(
        f"({c} IS NOT NULL OR _text_{c} IN ({missing_tokens_sql}))" for c in columns
    )
    return (
        split_df.withColumns(
            {f"_text_{c}": F.expr(unquote_field_sql(i)) for i, c in enumerate(columns)}
        )
        .withColumns({c: F.expr(cast_field_sql(c)) for c in columns})
        .withColumn("malformed", F.expr(f"NOT (_complete AND {all_fields_valid})"))
        .selectExpr(
            *lines.columns,
            *(f"if(malformed, NULL, {c}) AS {c}" for c in columns),
            "malformed",
        )
    )
