"""Change detection between two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.functions.flags import all_not_null
from plantspark.functions.hashing import row_hash


def find_changed_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys that were inserted, updated or deleted, with their row counts in both snapshots.

    Keys need not be unique. A key counts as updated if its set of distinct rows, compared on
    `columns`, differs between the snapshots. Rows with a null key are excluded.
    """

    def hash_rows(snapshot: DataFrame, is_new: bool) -> DataFrame:
        return snapshot.filter(all_not_null(*keys)).select(
            *keys,
            row_hash(snapshot, columns).alias("_hash"),
            F.lit(is_new).alias("_is_new"),
        )

    hash_counts = (
        hash_rows(old, False)
        .unionByName(hash_rows(new, True))
        .groupBy(*keys, "_hash")
        .agg(
            F.expr("count_if(NOT _is_new) AS _old"), F.expr("count_if(_is_new) AS _new")
        )
    )
    change_type_sql = (
        "CASE WHEN old_rows = 0 THEN 'inserted' WHEN new_rows = 0 THEN 'deleted'"
    )
    return (
        hash_counts.groupBy(*keys)
        .agg(
            F.sum("_old").alias("old_rows"),
            F.sum("_new").alias("new_rows"),
            F.expr("bool_or(_old = 0 OR _new = 0) AS _differs"),
        )
        .filter("_differs")
        .selectExpr(
            *keys,
            f"{change_type_sql} ELSE 'updated' END AS change_type",
            "old_rows",
            "new_rows",
        )
    )


def label_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `after` and the keys found only in `before`, each with its `change_type`.

    Keys must be unique and non-null. The change type is inserted, updated, unchanged or deleted.
    """
    values = F.struct(*(name for name in after.columns if name not in keys))
    change_type_sql = """CASE WHEN _before IS NULL THEN 'inserted' WHEN _after IS NULL THEN 'deleted'
                     WHEN _before <=> _after THEN 'unchanged' ELSE 'updated' END"""
    return (
        before.select(*keys, values.alias("_before"))
        .join(after.select(*keys, values.alias("_after")), list(keys), "full")
        .selectExpr(*keys, "_after.*", f"{change_type_sql} AS change_type")
    )
