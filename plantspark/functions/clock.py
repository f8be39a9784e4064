"""Calendar fields and time arithmetic on UTC `TIMESTAMP_NTZ` columns.

`date_trunc`, `unix_micros` and `timestamp_diff` first convert these values to the session time zone,
which shifts them at DST transitions. These helpers avoid that, so results are session-independent.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A midnight earlier than any real timestamp, so that integer division by a period always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# An ISO 8601 date with an optional time and UTC offset. The capture groups are the local time,
# offset hours and offset minutes. Spark's cast alone is far more lenient.
_LOCAL_TIME = (
    r"(?:(?!0000)\d{4}|[+-]\d{4,6})-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?"
)
_ZONED_TIME = (
    rf"^ *({_LOCAL_TIME})(?<!-\d\d)(?:Z|([+-](?:[01]\d|2[0-3]))(?::?([0-5]\d))?) *\z"
)


def parse_time(name: str) -> Column:
    """Parse an ISO 8601 string to UTC, assuming UTC if it has no offset. Return null for other input."""
    local_time, hours, minutes = (
        f"nullif(regexp_extract(`{name}`, r'{_ZONED_TIME}', {n}), '')"
        for n in (1, 2, 3)
    )
    offset = f"CAST(coalesce({hours}, '0') || ':' || coalesce({minutes}, '0') AS INTERVAL HOUR TO MINUTE)"
    return F.expr(rf"""
        CASE WHEN `{name}` RLIKE r'^ *{_LOCAL_TIME} *\z' THEN try_cast(`{name}` AS TIMESTAMP_NTZ)
             ELSE try_cast({local_time} AS TIMESTAMP_NTZ) - {offset} END""")


def to_utc(name: str) -> Column:
    """Convert a `TIMESTAMP`, which Spark displays in the session time zone, to a UTC `TIMESTAMP_NTZ`."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * unix_micros(`{name}`)"
    )


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL '{seconds}' SECOND")


def period_index(name: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains the timestamp."""
    return F.expr(f"CAST(`{name}` - {_ORIGIN} AS BIGINT) DIV {period_seconds}")


def next_period_index(name: str, period_seconds: int) -> Column:
    """Return the index of the first period that starts at or after the timestamp."""
    previous_microsecond = f"`{name}` - INTERVAL '0.000001' SECOND"
    return F.expr(
        f"CAST({previous_microsecond} - {_ORIGIN} AS BIGINT) DIV {period_seconds} + 1"
    )


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.expr(_ORIGIN) + seconds_interval(period_seconds) * index


def floor_time(name: str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its period."""
    return period_start(period_index(name, period_seconds), period_seconds)


def exact_seconds(start_col: str, end_col: str) -> Column:
    """Return the seconds from `start_col` to `end_col` as a decimal, which sums without rounding error."""
    return F.expr(f"CAST(`{end_col}` - `{start_col}` AS DECIMAL(18, 6))")


def elapsed_time(start_col: str, end_col: str, unit_seconds: int = 1) -> Column:
    """Return the duration from `start_col` to `end_col` in fractional units of `unit_seconds`."""
    return exact_seconds(start_col, end_col).cast("double") / unit_seconds


def week_start(name: str) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(F.to_date(name), "week")


def shift_label(name: str, shifts: Sequence[tuple[str, int, int]]) -> Column:
    """Return the timestamp's shift, or null for a null timestamp. `shifts` must be sorted by hour."""
    hour = F.hour(name)
    return F.coalesce(
        *(F.when(hour < end_hour, label) for label, _, end_hour in shifts)
    )


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Return a UTC `TIMESTAMP_NTZ` literal. A naive `datetime` is assumed to be in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
