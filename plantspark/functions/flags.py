"""Null-safe validation predicates. Each returns false, never null, when a required value is missing."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def all_not_null(*names: str) -> Column:
    """Check that none of the columns is null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def is_one_of(name: str, allowed_values: Sequence[str]) -> Column:
    """Check that the value is in `allowed_values`. Matching is case- and whitespace-sensitive."""
    return null_to_false(F.col(name).isin(*allowed_values))


def in_range(name: str, bounds: Sequence[float]) -> Column:
    """Check that the value is within the inclusive bounds."""
    low, high = map(float, bounds)
    return F.expr(
        f"(`{name}` >= double('{low}') AND `{name}` <= double('{high}')) IS TRUE"
    )


def all_in_range(ranges: Mapping[str, Sequence[float]]) -> Column:
    return all_of(in_range(name, bounds) for name, bounds in ranges.items())


def is_positive(name: str) -> Column:
    """Check that the value is greater than 0 and not NaN."""
    return F.expr(f"(`{name}` > 0 AND NOT isnan(`{name}`)) IS TRUE")


def sum_equals(left_col: str, right_col: str, total_col: str) -> Column:
    """Check that two counts sum to `total_col`. Return false on overflow."""
    return F.expr(f"(try_add(`{left_col}`, `{right_col}`) = `{total_col}`) IS TRUE")
