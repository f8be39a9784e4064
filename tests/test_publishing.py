"""Tests that silver and gold are published atomically, even with interrupted runs and concurrent reads."""

import shutil
from itertools import count

import pytest

from plantspark.sources import files, layers
from plantspark.sources.layers import Lake, Layer, snapshot
from plantspark.sources.store import TableStore


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake 1"))


@pytest.fixture
def publish(lake, monkeypatch):
    def publish_run(run_id, max_markers=None):
        """Publish a table containing `run_id` to both layers, interrupting after `max_markers` marker writes."""
        marker_counter = count()

        def publish_or_interrupt(*args, publish_text=files.publish_text):
            if next(marker_counter) == max_markers:
                raise InterruptedError
            publish_text(*args)

        with monkeypatch.context() as patch:
            patch.setattr(files, "publish_text", publish_or_interrupt)
            with lake.publishing() as lake_layers:
                for layer in lake_layers:
                    layer.write(
                        "run", lake.spark.range(run_id, run_id + 1, numPartitions=1)
                    )

    return publish_run


def get_published_run_ids(*lake_layers):
    return [df and df.first().id for df in (layer.read("run") for layer in lake_layers)]


@pytest.mark.parametrize("earlier", [None, 1])
@pytest.mark.parametrize("markers", [0, 1, 2])
def test_publish_is_atomic_when_interrupted_at_any_marker(
    spark, lake, publish, tmp_path, earlier, markers
):
    if earlier:
        publish(earlier)
    with pytest.raises(InterruptedError):
        publish(2, markers)
    lake_copy = Lake(spark, str(shutil.copytree(lake.folder, tmp_path / "moved")))
    assert (
        get_published_run_ids(lake.silver, lake.gold, lake_copy.silver, lake_copy.gold)
        == [2 if markers == 2 else earlier] * 4
    )
    publish(3)
    assert get_published_run_ids(lake.silver, lake.gold) == [3, 3]


def test_silver_only_write_does_not_commit_gold_from_an_interrupted_run(
    spark, lake, publish
):
    publish(1)
    with pytest.raises(InterruptedError):
        publish(2, max_markers=1)
    lake.silver.write("other", spark.range(1))
    assert get_published_run_ids(lake.silver, lake.gold) == [1, 1]


def test_pending_folders_expire_only_when_superseded_by_a_later_run(
    spark, lake, publish
):
    with pytest.raises(InterruptedError):
        publish(1, max_markers=1)
    assert TableStore(spark, lake.gold.folder).expired_folders() == []
    publish(2)
    assert len(TableStore(spark, lake.gold.folder).expired_folders()) == 1


def test_gold_can_be_copied_without_silver(spark, lake, publish, tmp_path):
    publish(1)
    assert get_published_run_ids(
        Layer(spark, str(shutil.copytree(lake.gold.folder, tmp_path / "copy")))
    ) == [1]


def test_snapshot_is_consistent_under_concurrent_publishes(lake, publish, monkeypatch):
    def open_and_publish(spark, folder):
        monkeypatch.undo()
        store = TableStore(spark, folder)
        publish(2)
        return store

    publish(1)
    monkeypatch.setattr(layers, "TableStore", open_and_publish)
    snapshot_layers = snapshot(lake.silver, lake.gold)
    publish(3)
    assert get_published_run_ids(*snapshot_layers) == [2, 2]
