"""Tests for reading Parquet directories as feeds and deriving ingest sequence numbers from file order."""

from datetime import date, datetime
from decimal import Decimal
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from plantspark.operators.prefix import prefix_sums
from plantspark.sources.feeds import ERP, SENSOR, parse_times
from plantspark.sources.file_order import FileOrder
from plantspark.sources.parquet_feeds import read_parquet
from tests.tables import (
    make_arrow_table,
    at,
    column,
    reading,
    make_table_with_overrides,
    rows,
    table,
)


@pytest.fixture
def deliver(tmp_path):
    def write(name, minute, without=(), **extra_values):
        columns = {
            column: dtype
            for column, dtype in SENSOR.columns.items()
            if column not in without
        }
        extra_types = {
            column: SENSOR.all_columns.get(column, "string") for column in extra_values
        }
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(
                columns | extra_types,
                [reading(minute, power_kw=minute, **extra_values)],
            ),
            tmp_path / name,
        )

    return write


@pytest.mark.parametrize("lacking", "abc")
def test_missing_column_error_names_the_file_regardless_of_file_order(
    spark, tmp_path, deliver, lacking
):
    for name in "abc":
        deliver(f"{name} 1.parquet", 0, without=["pressure_bar"] * (name == lacking))
    with pytest.raises(
        ValueError, match=f"/{lacking} 1.parquet lacks the columns pressure_bar"
    ):
        read_parquet(spark, str(tmp_path), SENSOR)


def test_schema_is_validated_on_hadoop_only_filesystems(spark, tmp_path, deliver):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.plant.link./feed", tmp_path.as_uri()
    )
    deliver("a.parquet", 0)
    assert read_parquet(spark, "viewfs://plant/feed", SENSOR).count() == 1
    deliver("b.parquet", 1, without=["power_kw"])
    with pytest.raises(ValueError, match="/b.parquet lacks the columns power_kw"):
        read_parquet(spark, "viewfs://plant/feed", SENSOR)


def test_ingest_seq_must_be_in_all_files_or_none(spark, tmp_path, deliver):
    deliver("a.parquet", 0)
    deliver("b.parquet", 1, ingest_seq=5)
    with pytest.raises(ValueError, match="/a.parquet lacks ingest_seq"):
        read_parquet(spark, str(tmp_path), SENSOR)


def test_reads_subdirectories_and_extra_columns_but_skips_partial_files(
    spark, tmp_path, deliver
):
    deliver("a.parquet", 0)
    deliver("b/a.parquet", 1, gateway="north")
    deliver("c.parquet", 2)
    (tmp_path / "0.parquet.part").write_bytes(b"PAR1")
    df = read_parquet(spark, str(tmp_path), SENSOR)
    assert (column(df, "power_kw"), column(df, "gateway")) == (
        [0, 1, 2],
        [None, "north", None],
    )


def test_reads_partition_columns_from_directory_names(spark, tmp_path, deliver):
    deliver("line_id=B/a.parquet", 0, without=["line_id"])
    deliver("line_id=C/a.parquet", 1, without=["line_id"])
    assert column(read_parquet(spark, str(tmp_path), SENSOR), "line_id") == ["B", "C"]


def test_partition_values_are_read_verbatim_alongside_unpartitioned_files(
    spark, tmp_path, deliver
):
    deliver("a.parquet", 0)
    deliver("line_id=007/a.parquet", 1, without=["line_id"])
    assert column(read_parquet(spark, str(tmp_path), SENSOR), "line_id") == ["A", "007"]


@pytest.mark.parametrize("layout", ["blocks", "ranges"])
def test_types_from_different_exporters_are_cast_to_feed_schema(
    sessions, tmp_path, layout
):
    exporters = {
        "a": {},
        "b": {
            "timestamp": pa.array([at(1)], pa.timestamp("ns")),
            "line_id": pa.array(["A"]).dictionary_encode(),
        },
        "c": {
            "timestamp": pa.array([at(2)], pa.timestamp("ms", "UTC")),
            "power_kw": pa.array([120], pa.int16()),
        },
        "d": {
            "power_kw": ["120"],
            "is_anomaly_flag": [1],
            "pressure_bar": [Decimal("4.00")],
        },
    }
    for minute, (name, overrides) in enumerate(exporters.items()):
        pq.write_table(
            make_table_with_overrides(
                SENSOR, reading(minute, is_anomaly_flag=True), **overrides
            ),
            tmp_path / f"{name}.parquet",
        )
    df = read_parquet(sessions[layout], str(tmp_path), SENSOR)
    assert dict(df.dtypes) == SENSOR.all_columns
    expected = [
        reading(minute, is_anomaly_flag=True, ingest_seq=minute) for minute in range(4)
    ]
    assert [row.asDict() for row in df.orderBy("ingest_seq").collect()] == expected


def test_nanoseconds_in_a_single_file_are_floored_to_microseconds(spark, tmp_path):
    path = tmp_path / "day [1].parquet"
    pq.write_table(
        make_table_with_overrides(
            SENSOR, reading(0), timestamp=pa.array([-1], pa.timestamp("ns"))
        ),
        path,
    )
    assert column(read_parquet(spark, str(path), SENSOR), "timestamp") == [
        datetime(1969, 12, 31, 23, 59, 59, 999_999)
    ]


def test_all_null_columns_may_have_any_source_type(spark, tmp_path):
    null_columns = {
        "order_date": pa.nulls(1),
        "batch_id": [float("nan")],
        "actual_units": [float("nan")],
    }
    pq.write_table(
        make_table_with_overrides(
            ERP, {}, **null_columns, attainment_pct=["NA"], planned_units=[1.2e7]
        ),
        tmp_path / "a.parquet",
    )
    pq.write_table(
        make_table_with_overrides(ERP, {"order_date": date(2026, 1, 5)}),
        tmp_path / "b.parquet",
    )
    df = read_parquet(spark, str(tmp_path), ERP).select(
        *null_columns, "attainment_pct", "planned_units"
    )
    assert rows(df) == [
        (None, None, None, None, 12_000_000),
        (date(2026, 1, 5), None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("actual_units", 12.5),
        ("actual_units", "many"),
        ("order_date", 20260105),
        ("line_id", ["A"]),
    ],
)
def test_invalid_cast_error_names_the_file(spark, tmp_path, name, value):
    pq.write_table(make_table_with_overrides(ERP, {}), tmp_path / "a.parquet")
    pq.write_table(
        make_table_with_overrides(ERP, {}, **{name: [value]}), tmp_path / "b 1.parquet"
    )
    with pytest.raises(
        PySparkException, match=f"/b 1.parquet has .* in {name}, which is no"
    ):
        read_parquet(spark, str(tmp_path), ERP).collect()


def test_conflicting_timestamp_and_extra_column_types_merge_losslessly(
    sessions, tmp_path
):
    utc_timestamps = pa.array([at(0)], pa.timestamp("us", "UTC"))
    pq.write_table(
        make_table_with_overrides(
            SENSOR, {}, timestamp=utc_timestamps, rack=[1], tags=[["x"]]
        ),
        tmp_path / "a.parquet",
    )
    pq.write_table(
        make_table_with_overrides(
            SENSOR, {}, timestamp=["soon"], rack=[1.5], tags=[True]
        ),
        tmp_path / "b.parquet",
    )
    df = read_parquet(sessions["blocks"], str(tmp_path), SENSOR)
    expected = [("2026-01-05 00:00:00", 1, '["x"]'), ("soon", 1.5, "true")]
    assert rows(df.select("timestamp", "rack", "tags")) == expected
    assert column(parse_times(df, SENSOR, strict=False), "timestamp") == [at(0), None]


@pytest.mark.parametrize("count", [0, 1, 500])
def test_prefix_sums_equal_a_running_total(spark, count):
    sizes = [n * 7919 % 100 for n in range(count)]
    sums_df, end_offset = prefix_sums(
        table(spark, "n bigint, size bigint", enumerate(sizes)).repartition(3),
        "n",
        "size",
        10,
    )
    assert [*column(sums_df, "before", "n"), end_offset] == list(
        accumulate(sizes, initial=10)
    )


def test_sequence_offsets_stay_ordered_across_nine_million_1gb_files(spark):
    sizes = spark.range(9_000_000).selectExpr(
        "string(10000000 + id) AS uri", "1000000000L AS size"
    )
    file_order = FileOrder(sizes)
    assert rows(
        file_order.starts.selectExpr(
            "every(before = (bigint(uri) - 10000000) * 1000000000)"
        )
    ) == [(True,)]
    assert file_order.end == 9 * 10**15
