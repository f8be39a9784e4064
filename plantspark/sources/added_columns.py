"""Helpers for extra columns that a source adds to its feed, whose names may collide with internal columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

_MASK_PREFIX = "_added_"


def rename_reserved_columns(df: DataFrame, reserved: Collection[str]) -> DataFrame:
    """Prefix each column whose lowercased name is in `reserved` with `source_`, repeating until it is unique."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}

    def make_unique(name: str) -> str:
        return make_unique(f"source_{name}") if name.lower() in used_names else name

    return _rename_columns(
        df,
        [
            make_unique(name) if name.lower() in reserved else name
            for name in df.columns
        ],
    )


def mask_added_columns(df: DataFrame, known_cols: Collection[str]) -> DataFrame:
    """Hex-encode column names not in `known_cols` to avoid collisions. `unmask_added_columns` reverses this."""
    return _rename_columns(
        df,
        [
            name if name in known_cols else _MASK_PREFIX + name.encode().hex()
            for name in df.columns
        ],
    )


def has_masked_columns(df: DataFrame) -> bool:
    """Return whether `df` has any columns renamed by `mask_added_columns`, such as load metadata."""
    return any(name.startswith(_MASK_PREFIX) for name in df.columns)


def unmask_added_columns(df: DataFrame) -> DataFrame:
    original_names = [
        (
            bytes.fromhex(name[len(_MASK_PREFIX) :]).decode()
            if name.startswith(_MASK_PREFIX)
            else name
        )
        for name in df.columns
    ]
    return _rename_columns(df, original_names)


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df if names == df.columns else df.toDF(*names)
