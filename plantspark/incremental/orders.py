"""Full extracts of production orders: load history, point-in-time replay and incremental refresh."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.config import DEFAULT_CONFIG, PlantConfig
from plantspark.functions.clock import utc_now
from plantspark.incremental.gold import ATTAINMENT
from plantspark.operators.changes import label_changes
from plantspark.plans.bronze import with_load_metadata
from plantspark.plans.gold import production_attainment
from plantspark.plans.silver import clean_erp
from plantspark.sources.feeds import ERP
from plantspark.sources.store import Table, TableStore

HISTORY = Table("erp_history", partition="load_no")
LAST_REFRESH = Table("last_refresh")


def append_extract(
    store: TableStore,
    orders_df: DataFrame,
    load_no: int,
    source: str,
    loaded_at: datetime | None = None,
) -> None:
    """Append an extract to the bronze history, skipping load numbers that were already applied."""
    if store.has_applied(f"load {load_no}"):
        return
    bronze_df = with_load_metadata(orders_df, ERP, source, loaded_at or utc_now())
    with store.commit(f"load {load_no}"):
        store.append(HISTORY, bronze_df.withColumn("load_no", F.lit(load_no)))


def attainment_as_of(
    store: TableStore, load_no: int, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Recompute weekly attainment as of the given load, using only the bronze history."""
    if not store.has_applied(f"load {load_no}"):
        raise LookupError(f"load {load_no} has not landed in {store.folder}")
    extract_df = store.read(HISTORY.name, partitions=[str(load_no)])
    return production_attainment(clean_erp(extract_df, config))


def refresh_attainment(
    store: TableStore, orders_df: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sync the stored weekly attainment with a new extract, writing only the changes.

    Returns every line-week present before or after the refresh, with its `change_type`.
    """
    new_df = production_attainment(clean_erp(orders_df, config))
    with store.commit():
        existing_df = store.read(ATTAINMENT.name, like=new_df)
        report_df = store.overwrite(
            LAST_REFRESH, label_changes(existing_df, new_df, ATTAINMENT.keys)
        )
        changed_df = report_df.filter("change_type != 'unchanged'")
        store.replace(
            ATTAINMENT,
            changed_df,
            changed_df.filter("change_type != 'deleted'").drop("change_type"),
        )
    return report_df
