"""Tests that full partitions are copied and bucketed without a shuffle."""

from plantspark.session import BUCKET_BYTES
from plantspark.sources.store import Table, TableStore
from tests.comparison import assert_same_rows
from tests.large_loads import get_executed_plan, capture_writes


def test_full_partitions_are_rewritten_without_a_shuffle(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    writes = capture_writes(monkeypatch)
    session.conf.set(BUCKET_BYTES.key, 4)
    store = TableStore(session, str(tmp_path))
    table = Table("values", ("day", "line"), "day", ("line",))
    df = session.range(0, 4000, 1, 2).selectExpr(
        "id DIV 2000 AS day", "id % 20 AS line", "md5(string(id)) AS value"
    )
    updates_df = df.filter("day = 1 AND line = 3").selectExpr(
        "day", "line", "'revised' AS value"
    )
    with store.commit():
        store.append(table, df, clustered=True)
        store.replace(table, updates_df, updates_df, clustered=True)

    assert store.tables[table.name]["buckets"] > 1
    assert not any(
        "REBALANCE" in get_executed_plan(written_df) for _, written_df in writes
    )
    assert_same_rows(
        store.read(table.name), df.filter("day != 1 OR line != 3").union(updates_df)
    )
    assert_same_rows(store.look_up(table, updates_df), updates_df)
