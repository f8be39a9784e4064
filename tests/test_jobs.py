import json
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from plantspark.cli import main
from plantspark.jobs.bundle import KPI_FAMILIES, KpiBundle
from plantspark.sources.feeds import ERP, FEEDS, MAINTENANCE, SENSOR, TIME_TYPES
from plantspark.sources.layers import Lake
from tests.tables import at, column, reading, rows


@pytest.fixture(scope="module")
def lake(spark, odd_dir, tmp_path_factory):
    """Run the full pipeline through the CLI and return the resulting lake, with the CSV feeds in `raw`."""
    lake_dir = tmp_path_factory.mktemp("lake")
    main(["export-csv", odd_dir, f"{lake_dir}/raw"])
    main(["run", f"{lake_dir}/raw", str(lake_dir)])
    return Lake(spark, str(lake_dir))


def test_manifest_lists_path_and_row_count_for_every_feed(lake, plant):
    manifest = json.loads(Path(lake.folder, "raw", "manifest.json").read_text())
    assert manifest["feeds"] == {
        feed.domain: {
            "path": f"{lake.folder}/raw/{feed.name}.csv",
            "row_count": plant.raw(feed).count(),
        }
        for feed in FEEDS
    }


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.domain)
def test_silver_parses_bronze_time_strings_and_preserves_load_metadata(lake, feed):
    bronze_df = lake.bronze.require(feed.domain)
    silver_df = lake.silver.require(feed.domain)
    assert {dict(bronze_df.dtypes)[name] for name in feed.columns_of(*TIME_TYPES)} == {
        "string"
    }
    assert dict(silver_df.dtypes).items() >= feed.columns.items()
    assert silver_df.select("_loaded_at", "_source_file").distinct().count() == 1


def test_missing_tables_return_empty_kpi_families_with_same_schema(
    spark, lake, tmp_path
):
    populated_families = KpiBundle(
        spark, lake.gold.folder, lake.silver.folder
    ).families()
    empty_bundle = KpiBundle(spark, str(tmp_path), str(tmp_path))
    assert {name: df.dtypes for name, df in empty_bundle.families().items()} == {
        name: df.dtypes for name, df in populated_families.items()
    }
    assert rows(empty_bundle.sizes()) == [(name, 0, 0) for name in sorted(KPI_FAMILIES)]
