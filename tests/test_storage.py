import gc
import re
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from plantspark.session import BUCKET_BYTES, RETENTION_SECONDS
from plantspark.sources import store as store_module
from plantspark.sources.scratch import materialize, scratch_scope, shared_root
from plantspark.sources.store import Table, TableStore
from tests.tables import at, rows, table

NOTES_TABLE = Table("notes", ("key",))
LOG_TABLE = Table("log")


@pytest.fixture
def notes(spark):
    return lambda *records: table(spark, "key string, n bigint", records).coalesce(1)


@pytest.mark.parametrize(
    "layout", [{}, {"partition": "key"}, {"bucket_by": ("key",)}], ids=str
)
def test_random_merges_match_reference_model_and_reads_need_no_join(
    sessions, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(store_module, "_MAX_FOLDERS", 4)
    spark, rng, expected = sessions["ranges"], Random(6), []
    store = TableStore(spark, str(tmp_path))
    target_table = replace(NOTES_TABLE, **layout)
    for step in range(14):
        keys = rng.sample(["a", "b", "c", "d", None], 2)
        new_rows = [(key, step) for key in rng.choices(keys, k=rng.randrange(4))]
        write_method = rng.choice([store.append, store.upsert, store.replace])
        batch_df = table(spark, "key string, n bigint", new_rows)
        with store.commit():
            if write_method == store.replace:
                written_df = write_method(
                    target_table, table(spark, "key string", zip(keys)), batch_df
                )
            else:
                keys = (
                    [] if write_method == store.append else [key for key, _ in new_rows]
                )
                written_df = write_method(target_table, batch_df)
        expected = [row for row in expected if row[0] not in keys] + new_rows
        assert (rows(store.read("notes")), rows(written_df)) == (
            sorted(expected, key=repr),
            sorted(new_rows, key=repr),
        )
    assert "Join" not in store.read("notes")._jdf.queryExecution().toString()
    folders = {file.rpartition("/")[0] for file in store.read("notes").inputFiles()}
    assert (
        max(
            Counter(re.sub("_version=[^/]+", "", folder) for folder in folders).values()
        )
        < 4
    )

    store.compact()
    reopened_store = TableStore(spark, str(tmp_path))
    (folder,) = reopened_store.folders_in_use()
    parquet_df = spark.read.parquet(folder).select("key", "n")
    assert (
        rows(reopened_store.read("notes"))
        == rows(parquet_df)
        == sorted(expected, key=repr)
    )


def test_upsert_rewrites_only_affected_partitions_and_expires_old_versions(
    spark, tmp_path
):
    days_table = Table("days", ("n", "date"), partition="date")
    store = TableStore(spark, str(tmp_path))
    history_df = table(
        spark,
        "n bigint, date date, note string",
        [(n, at(n % 3 * 1440).date(), "old") for n in range(9)],
    )
    with store.commit():
        files_before = set(store.upsert(days_table, history_df).inputFiles())
    with store.commit():
        store.upsert(days_table, history_df.filter("n = 4").replace("old", "new"))

    assert rows(store.read("days").groupBy("note").count()) == [("new", 1), ("old", 8)]
    assert {
        file.split("/")[-2]
        for file in files_before ^ set(store.read("days").inputFiles())
    } == {"date=2026-01-06"}
    (expired_folder,) = store.expired_folders()
    assert re.search("/_version=0_.*/date=2026-01-06$", expired_folder)


def test_active_writer_deletes_only_versions_it_wrote_and_superseded(spark, tmp_path):
    session = spark.newSession()
    partitioned_table = replace(NOTES_TABLE, partition="key")
    session.conf.set(RETENTION_SECONDS.key, 0)
    for step, keys in enumerate(["a", "ab", "a", "a", "a"]):
        if step < 2:
            store = TableStore(session, str(tmp_path))
        with store.commit():
            store.upsert(
                partitioned_table,
                table(session, "key string, n bigint", ((key, step) for key in keys)),
            )
    assert rows(store.read("notes")) == [("a", 4), ("b", 1)]
    on_disk_df = session.read.parquet(f"{tmp_path}/notes").select("key", "n")
    assert rows(on_disk_df) == [("a", 0), ("a", 3), ("a", 4), ("b", 1)]


def test_bucket_count_grows_with_table_so_lookups_scan_smaller_fraction(
    spark, tmp_path
):
    session = spark.newSession()
    bucketed_table = Table("numbers", ("id",), bucket_by=("id",))
    scan_fractions = []
    session.conf.set(BUCKET_BYTES.key, 1000)
    store = TableStore(session, str(tmp_path))
    for start, stop in ((0, 10), (10, 5_000), (5_000, 200_000)):
        with store.commit():
            store.append(bucketed_table, session.range(start, stop))
        scan_fractions.append(
            store.near(bucketed_table, session.range(7, 8)).count() / stop
        )
        assert rows(
            store.look_up(bucketed_table, session.range(stop - 2, stop + 2))
        ) == [(stop - 2,), (stop - 1,)]
    assert (
        scan_fractions[0] == 1 and scan_fractions[1] < 0.3 and scan_fractions[2] < 0.05
    )
    assert (
        store.read("numbers").distinct().count()
        == store.read("numbers").count()
        == 200_000
    )


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
    spark, tmp_path, notes
):
    store = TableStore(spark, str(tmp_path))
    log_table = replace(LOG_TABLE, open_ended=True)
    with store.commit():
        store.append(log_table, notes(("a", 1)))
        store.append(
            log_table, notes(("b", 2)).selectExpr("'x' AS `by.whom`", "n", "key")
        )
        store.append(log_table, notes(("c", 3)).selectExpr("key", "'y' AS `By.Whom`"))
    assert rows(store.read("log")) == [("a", 1, None), ("b", 2, "x"), ("c", None, "y")]
    with pytest.raises(ValueError, match=r"differ in \['n'\]"), store.commit():
        store.append(log_table, notes(("d", 4)).selectExpr("key", "string(n)"))


def test_interrupted_commit_rolls_back_and_can_be_retried(spark, tmp_path, notes):
    store = TableStore(spark, str(tmp_path))
    with store.commit("first"):
        store.upsert(NOTES_TABLE, notes(("a", 1)))
    with pytest.raises(InterruptedError), store.commit("second"):
        store.upsert(NOTES_TABLE, notes(("a", 2), ("b", 2)))
        store.append(LOG_TABLE, notes(("lost", 2)))
        raise InterruptedError
    assert len(list(tmp_path.glob("*/_version=*"))) == 1 and "log" not in store

    store = TableStore(spark, str(tmp_path))
    assert rows(store.read("notes")) == [("a", 1)]
    assert store.has_applied("first") and not store.has_applied("second")
    with store.commit("second"):
        store.upsert(NOTES_TABLE, notes(("c", 3)))
    assert rows(store.read("notes")) == [("a", 1), ("c", 3)]
    assert "log" not in store


def test_rejects_commit_from_stale_writer(spark, tmp_path, notes):
    stale_store = TableStore(spark, str(tmp_path))
    current_store = TableStore(spark, str(tmp_path))
    with current_store.commit():
        current_store.append(LOG_TABLE, notes(("a", 1)))
    with pytest.raises(RuntimeError, match="another writer"), stale_store.commit():
        stale_store.append(LOG_TABLE, notes(("b", 2)))
    assert rows(current_store.read("log")) == [("a", 1)]


def test_rejects_writes_outside_commit_or_with_missing_columns(spark, tmp_path, notes):
    store = TableStore(spark, str(tmp_path))
    df = notes(("a", 1))
    with pytest.raises(RuntimeError, match="inside TableStore.commit"):
        store.append(LOG_TABLE, df)
    with store.commit():
        store.append(LOG_TABLE, df)
        store.append(LOG_TABLE, df)
    with pytest.raises(ValueError, match="differ in"), store.commit():
        store.append(LOG_TABLE, df.drop("n"))
    assert rows(store.read("log")) == [("a", 1)] * 2


def test_reading_selected_dates_prunes_other_partitions(spark, tmp_path):
    monday, tuesday = at(0).date(), at(1440).date()
    days_df = table(
        spark, "n bigint, date date", [(1, monday), (2, tuesday), (3, None)]
    )
    store = TableStore(spark, str(tmp_path))
    with store.commit():
        store.append(Table("days", partition="date"), days_df)
    pruned_df = store.near(Table("days", partition="date"), days_df.filter("n != 2"))
    assert rows(pruned_df) == [(1, monday), (3, None)]
    assert len(pruned_df.inputFiles()) == 2
    assert store.read("days", partitions=["1999-01-01"]).isEmpty()
    assert store.read("days", partitions=[]).isEmpty()


def test_layer_overwrites_entire_table_and_preserves_columns_when_empty(layer, notes):
    layer.write("notes", notes(("a", 1), ("b", 2)), partition="key")
    assert rows(layer.write("notes", notes(("a", 3)), partition="key")) == [("a", 3)]
    layer.write("notes", notes(), partition="key")
    assert layer.read("notes").columns == ["key", "n"]


def test_layer_treats_partially_written_table_as_missing(layer, notes):
    assert layer.read("notes") is None
    notes(("a", 1)).write.parquet(layer.path("notes"))
    (Path(layer.path("notes")) / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError):
        layer.require("notes")


def test_layer_serves_previous_tables_until_publish_completes(layer, notes):
    previous_df = layer.write("notes", notes(("a", 1)))
    with pytest.raises(
        PySparkException, match="on purpose"
    ), layer.publishing() as publisher:
        publisher.write("log", previous_df)
        publisher.write(
            "notes",
            previous_df.selectExpr("key", "string(raise_error('on purpose')) AS n"),
        )
    with layer.publishing() as publisher:
        publisher.write("notes", previous_df.replace(1, 2))
        assert rows(layer.read("notes")) == [("a", 1)] and layer.read("log") is None
    assert rows(layer.read("notes")) == [("a", 2)] and rows(previous_df) == [("a", 1)]


def test_layer_rejects_mixing_overwrite_and_merge_on_same_table(layer, notes):
    store = layer.store("notes")
    with store.commit():
        store.upsert(NOTES_TABLE, notes(("b", 2)))
    with pytest.raises(FileExistsError):
        layer.write("notes", notes(("a", 1)))
    assert rows(layer.read("notes")) == [("b", 2)]

    layer.write("log", notes(("a", 1)))
    with pytest.raises(FileExistsError):
        layer.store("log")


def test_scratch_tables_stay_in_checkpoint_dir_until_scope_exits(spark, notes):
    with scratch_scope(spark):
        (file_uri,) = materialize(notes(("a", 1))).inputFiles()
        file = Path(file_uri.removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_unscoped_scratch_table_is_deleted_once_no_plan_references_it(spark, notes):
    def collect_garbage():
        gc.collect()
        time.sleep(0.5)
        spark._jvm.System.gc()
        materialize(notes(("b", 2)))

    derived_df = materialize(notes(("a", 1))).distinct()
    file = Path(derived_df.inputFiles()[0].removeprefix("file://"))
    for _ in range(4):
        collect_garbage()
    assert rows(derived_df) == [("a", 1)]

    del derived_df
    for _ in range(20):
        if file.exists():
            collect_garbage()
    assert not file.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(cluster_session)
