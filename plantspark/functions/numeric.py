"""Rounding, safe arithmetic and null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shifts the logarithm of the smallest positive double, about -744.4, above zero.
_LOG_OFFSET = 750


def round_half_even(value: Column, places: int) -> Column:
    """Scale, round half to even and unscale, so that results match NumPy and pandas."""
    scale = 10.0**places
    return F.rint(value * scale) / scale


def mean_of_rounded(name: str, places: int, to_places: int | None = None) -> Column:
    """Aggregate values with `places` decimals into their exact mean, rounded to `to_places`.

    These means often fall on a rounding tie. Summing the values as scaled integers keeps the result
    independent of task completion order.
    """
    to_places = places if to_places is None else to_places
    scaled_sum = F.sum(F.rint(F.col(name) * 10.0**places))
    return (
        F.rint(F.try_divide(scaled_sum, F.count(name) * 10 ** (places - to_places)))
        / 10.0**to_places
    )


def total(name: str, condition: Column | None = None) -> Column:
    """Sum a column, ignoring nulls and returning 0 when no rows match."""
    return F.zeroifnull(
        F.sum(name if condition is None else F.when(condition, F.col(name)))
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(numerator, denominator) * 100


def availability_ratio(uptime: Column, downtime: Column) -> Column:
    """Return `uptime / (uptime + downtime)`, or 1.0 (fully available) if the total is not positive."""
    total_time = uptime + downtime
    return F.when(total_time > 0, uptime / total_time).otherwise(1.0)


def nan_to_null(name: str) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return F.expr(f"nanvl(`{name}`, NULL)")


def log_histogram_bin(name: str, resolution: int) -> Column:
    """Map any double to a log-scale histogram bin with a relative width of about `1 / resolution`.

    Bins preserve value order and do not require the data's range to be known.
    """
    bin_expr = (
        f"signum(`{name}`) * rint((ln(abs(`{name}`)) + {_LOG_OFFSET}) * {resolution})"
    )
    return F.expr(f"coalesce({bin_expr}, 0)")


def format_decimal(value: Column) -> Column:
    """Format a number with two decimals, or one if the second is 0: `91.25`, `87.5`, `100.0`."""
    without_negative_zero = value + 0.0
    return F.regexp_replace(F.format_string("%.2f", without_negative_zero), "0$", "")
