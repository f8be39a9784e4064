"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plantspark.queries import (
    batch_jobs,
    cross_feed,
    data_quality,
    features,
    gold,
    incremental,
    kpis,
    models,
    reports,
    sensor_statistics,
    silver,
    state_log,
    streams,
)

_QUERY_MODULES = (
    batch_jobs,
    silver,
    gold,
    kpis,
    reports,
    data_quality,
    sensor_statistics,
    state_log,
    cross_feed,
    features,
    incremental,
    streams,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
