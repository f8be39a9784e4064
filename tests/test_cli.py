"""Tests for CLI commands that are not part of a full pipeline run."""

import json
import shutil

import pytest
from pyspark.errors import PySparkException

from plantspark.cli import main
from plantspark.sources import feeds
from plantspark.sources.layers import Lake
from tests.comparison import run_reference_sql


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def path_of(odd_dir):
    return lambda feed: f"{odd_dir}/{feed.name}.parquet"


def test_loads_plant_config_from_file(lake, path_of, tmp_path):
    config_path = tmp_path / "plant.json"
    config_path.write_text(json.dumps({"attainment_range": [1000, 2000]}))
    main(
        [
            "--config",
            str(config_path),
            "load-orders",
            path_of(feeds.ERP),
            lake.folder,
            "--load-no",
            "1",
        ]
    )
    assert lake.gold.require("production_attainment").isEmpty()
    assert not lake.bronze.require("erp_history").isEmpty()


def test_assess_scores_merged_readings(lake, path_of, odd_dir, capsys):
    main(["merge-readings", path_of(feeds.SENSOR), lake.folder])
    main(["assess", lake.silver.folder, lake.gold.folder])
    (expected_score,) = run_reference_sql(odd_dir, "dq_sensor")[
        "composite_score"
    ].to_pylist()
    assert f"Mean composite score: {expected_score}" in capsys.readouterr().out


def test_screen_keys_reports_known_keys(lake, path_of, capsys):
    main(["screen-keys", path_of(feeds.ERP), lake.folder, "--domain", "erp"])
    assert "known_keys" in capsys.readouterr().out


def test_query_rejects_custom_config(odd_dir, tmp_path, capsys):
    (tmp_path / "plant.json").write_text(json.dumps({"baseline_quality": 0.5}))
    with pytest.raises(SystemExit):
        main(["--config", str(tmp_path / "plant.json"), "query", "oee_daily", odd_dir])
    assert "query uses the default settings" in capsys.readouterr().err


def test_merge_and_stream_reject_readings_without_ingest_seq(lake, plant, tmp_path):
    input_path = str(tmp_path / feeds.SENSOR.name)
    plant.raw(feeds.SENSOR).drop(feeds.INGEST_SEQ).write.parquet(input_path)
    with pytest.raises(ValueError, match="lacks ingest_seq"):
        main(["merge-readings", input_path, lake.folder])
    with pytest.raises(PySparkException, match="needs ingest_seq"):
        main(["stream", "first_readings", str(tmp_path), lake.silver.folder])
