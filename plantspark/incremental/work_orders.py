"""Upserts of new and corrected work orders into the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.functions.flags import all_not_null
from plantspark.operators.dedup import keep_first
from plantspark.plans.silver import clean_maintenance
from plantspark.sources.feeds import INGEST_SEQ, MAINTENANCE
from plantspark.sources.scratch import materialize
from plantspark.sources.store import Table, TableStore

WORK_ORDERS = Table(MAINTENANCE.domain, MAINTENANCE.key, bucket_by=MAINTENANCE.key)
QUARANTINE = Table("quarantine", (INGEST_SEQ,), bucket_by=(INGEST_SEQ,))


def save_work_orders(store: TableStore, extract_df: DataFrame) -> None:
    """Overwrite the table with a full extract. Any update takes precedence over these rows."""
    metadata_cols = {"origin": F.lit("kept"), INGEST_SEQ: F.lit(None).cast("bigint")}
    with store.commit():
        store.overwrite(
            WORK_ORDERS, clean_maintenance(extract_df).withColumns(metadata_cols)
        )


def upsert_work_orders(store: TableStore, updates_df: DataFrame) -> None:
    """Upsert the latest version of each work order, replacing all stored rows with the same id.

    Rows keep their version's `ingest_seq`, so updates are idempotent and may arrive out of order.
    `origin` indicates whether the id was in the extract. Updates with a null id are quarantined.
    """
    key_cols = list(WORK_ORDERS.keys)
    with store.commit():
        target_df = store.read(WORK_ORDERS.name, partitions=[])
        latest_df = materialize(
            keep_first(
                updates_df.filter(all_not_null(*key_cols)), key_cols, F.desc(INGEST_SEQ)
            )
        )
        existing_versions_df = (
            store.look_up(WORK_ORDERS, latest_df)
            .groupBy(*key_cols)
            .agg(
                F.max(INGEST_SEQ).alias("saved_seq"),
                F.expr("bool_or(origin != 'inserted') AS known"),
            )
        )
        upserts_df = (
            clean_maintenance(latest_df)
            .join(existing_versions_df, key_cols, "left")
            .filter(f"saved_seq IS NULL OR {INGEST_SEQ} > saved_seq")
            .withColumn("origin", F.expr("if(known, 'updated', 'inserted')"))
        )
        store.upsert(WORK_ORDERS, upserts_df.to(target_df.schema))
        store.upsert(QUARANTINE, updates_df.filter(~all_not_null(*key_cols)))
