"""Pre-aggregation for iterative model fitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.sources.scratch import materialize

WEIGHT = "_weight"


def aggregate_to_grid(
    df: DataFrame, feature_cols: Sequence[str], step: float, *group_cols: str
) -> DataFrame:
    """Bin rows into a grid and return each cell's feature means, with its row count as the weight.

    Rows that differ in any of `group_cols` are aggregated separately. Every row contributes, but fitting
    then iterates over a table whose size depends on the grid rather than the input row count.
    """
    cell_keys = [
        F.expr(f"rint(`{col_name}` / {step}) AS _cell_{i}")
        for i, col_name in enumerate(feature_cols)
    ]
    means = [F.avg(col_name).alias(col_name) for col_name in feature_cols]
    grid_df = df.groupBy(*group_cols, *cell_keys).agg(
        F.count("*").alias(WEIGHT), *means
    )
    return materialize(grid_df.select(*group_cols, *feature_cols, WEIGHT))
