"""Test that incremental merges match a full rebuild when loads are split, reordered, replayed or interrupted."""

import math
import random
import statistics
from pathlib import Path

import pytest
from plantspark.incremental import orders, work_orders
from plantspark.session import BUCKET_BYTES
from plantspark.sources import feeds
from plantspark.sources.store import TableStore
from tests.tables import column, reading, rows, table

MINUTES_PER_DAY = 1440


@pytest.fixture
def watched(spark, tmp_path, monkeypatch):
    """Return a store with small buckets and a mapping of table name to the row count scanned by its last lookup."""
    session, rows_scanned = spark.newSession(), {}
    session.conf.set(BUCKET_BYTES.key, 500)
    store = TableStore(session, str(tmp_path))

    def record_lookup(target, *args, original_near=store.near):
        rows_scanned[target.name] = (scanned_df := original_near(target, *args)).count()
        return scanned_df

    monkeypatch.setattr(store, "near", record_lookup)
    return store, rows_scanned


def test_append_extract_is_idempotent(plant, layer):
    extract_df = plant.raw(feeds.ERP)
    for _ in range(2):
        orders.append_extract(layer.store("erp_history"), extract_df, 1, "extract")
    assert layer.read("erp_history").count() == extract_df.count()
    with pytest.raises(LookupError):
        orders.attainment_as_of(layer.store("erp_history"), 2)
