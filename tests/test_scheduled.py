"""Tests for the scheduled job, using synthetic input files."""

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plantspark.cli import main
from plantspark.sources import files
from plantspark.sources.feeds import ERP, MACHINE_STATE, SENSOR
from plantspark.sources.layers import Lake
from tests.tables import at, column, reading, rows


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def deliver(tmp_path):
    def write(feed, name, *lines, header=None):
        (path := tmp_path / f"{feed.name}.csv" / name).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_text("\n".join([",".join(header or feed.columns), *lines]))

    return write


def order(order_id, actual_units, day="2026-01-05"):
    return f"{order_id},A,{day},Spool,B1,100,{actual_units},{actual_units},Day"


def test_recently_modified_files_are_deferred_until_settle_time_elapses(
    lake, deliver, tmp_path, caplog
):
    command = ["update", str(tmp_path), lake.folder, "--settle", "600"]
    deliver(ERP, "1.csv", order("O1", 80)[:12])
    main(command)
    assert lake.bronze.read("erp") is None and "1.csv for a later run" in caplog.text

    deliver(ERP, "1.csv", order("O1", 80), order("O2", 90))
    os.utime(tmp_path / f"{ERP.name}.csv" / "1.csv", (time.time() - 601,) * 2)
    deliver(ERP, "0.csv", order("O3", 70))
    main(command)
    assert rows(lake.silver.read("erp").select("actual_units")) == [(80,), (90,)]
    assert rows(lake.bronze.read("loaded_files").select("file")) == [
        (f"{ERP.name}.csv/1.csv",)
    ]
