"""Helpers for comparing Spark results with their reference SQL and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plantspark.queries.definitions import build_sql_definition

# Floating-point sums depend on summation order, so a value at a rounding tie can round either way.
# These columns are such sums, or derive from them, so allow one unit in the last decimal place.
COLUMN_TOLERANCES = {
    "total_running_hr": 0.01,
    "total_repair_hr": 0.01,
    "mtbf_hr": 0.01,
    "mttr_hr": 0.01,
    "avg_duration_hr": 0.01,
}


def run_reference_sql(folder: str | Path, query_name: str) -> pa.Table:
    """Run the SQL definition of `query_name` in DuckDB against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(build_sql_definition(query_name)).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_rows(actual), _sort_rows(expected)

    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            tolerance = COLUMN_TOLERANCES.get(field.name, 0) + 1e-9
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                tolerance,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}, which should be\n"
            f"{expected.take(mismatches[:1]).to_pylist()}"
        )
