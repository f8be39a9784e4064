"""Maintenance technician demand by date and shift, for crew planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.config import CORRECTIVE, DEFAULT_CONFIG, EMERGENCY, PlantConfig
from plantspark.functions.clock import HOUR
from plantspark.operators.intervals import peak_load, split_by_time_of_day
from plantspark.plans.silver import filter_valid_rows
from plantspark.sources.scratch import materialize

# Deduplication key. A work order that is resent, even with a different note, counts as one crew.
_WORK_ORDER_COLUMNS = (
    "work_order_id",
    "line_id",
    "maintenance_type",
    "start_timestamp",
    "end_timestamp",
    "technicians",
)


def crew_load(
    work_orders: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute order count, technician hours and peak staffing across all lines, per date and shift with any work.

    A valid silver work order occupies its technicians over [start, end). The night shift covers both the
    start and the end of a calendar date, and an order in both parts counts once. `repair_technician_hr`
    covers corrective and emergency work. `peak_technicians` is the maximum number working concurrently,
    first reached at `peak_at`.
    """
    orders = materialize(
        filter_valid_rows(work_orders)
        .filter("technicians > 0")
        .select(*_WORK_ORDER_COLUMNS)
        .distinct()
    )
    shift_segments = split_by_time_of_day(
        orders, "start_timestamp", "end_timestamp", config.shifts
    )

    def sum_technician_hours(technicians: Column) -> Column:
        return F.sum(technicians * F.col("seconds")).cast("double") / HOUR

    crew_size = F.col("technicians")
    keys = ["date", "stretch"]
    repair_crew_size = F.when(
        F.col("maintenance_type").isin(CORRECTIVE, EMERGENCY), crew_size
    ).otherwise(0)
    totals = shift_segments.groupBy(*keys).agg(
        F.count_distinct(F.struct(*_WORK_ORDER_COLUMNS)).alias("order_count"),
        sum_technician_hours(crew_size).alias("technician_hr"),
        sum_technician_hours(repair_crew_size).alias("repair_technician_hr"),
    )
    peaks = peak_load(shift_segments, keys, "_from", "_to", "technicians")
    return totals.join(peaks, keys).withColumnsRenamed(
        {"stretch": "shift", "peak": "peak_technicians"}
    )
