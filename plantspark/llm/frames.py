"""Helpers for running Arrow functions on executors and attaching the results to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantspark.llm.words import SLICE_BYTES, slice_by_bytes
from plantspark.sources.python_tasks import ship_library
from plantspark.sources.scratch import checkpoint


def _release_memory() -> None:
    """Release unused Arrow memory, since workers are reused and would otherwise hold their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply `func` like `mapInArrow`, except that it yields sequences of columns in `schema` order."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding about `max_bytes` of `text` each."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], max_bytes):
            yield batch[rows]


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    input_cols: Sequence[Column | str] = ("text",),
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying the row-wise `func` to Arrow arrays of `input_cols`.

    The first input must be a text or vector column. `func` receives about `max_bytes` of it per call.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        outputs = (
            func(*(array[rows] for array in arrays))
            for rows in slice_by_bytes(arrays[0], max_bytes)
        )
        result = pa.concat_arrays(
            [
                _to_record_batch(columns, arrow_schema).to_struct_array()
                for columns in outputs
            ]
        )
        _release_memory()
        return result

    # Mark the UDF nondeterministic, or the optimiser re-evaluates it in every filter on its result.
    udf = F.arrow_udf(apply_in_slices, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    result_df = df.withColumn(result_col, udf(*input_cols))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def look_up(df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]) -> DataFrame:
    """Left join `lookup_df` and add its non-key columns. `on` maps its join keys to expressions on `df`.

    The join is null-safe, and unmatched rows get nulls. There is no join hint, so Spark broadcasts
    `lookup_df` only if its measured size is small, and can split skewed keys in `df`.
    """
    left_aliases, right_aliases = (
        {name: temp_column_name() for name in names}
        for names in (on, lookup_df.columns)
    )
    # Compute the join keys first to avoid shuffling a text just for its hash.
    keyed_df = df.withColumns({left_aliases[name]: key for name, key in on.items()})
    join_conditions = [
        F.col(left_aliases[name]).eqNullSafe(F.col(right_aliases[name])) for name in on
    ]
    value_cols = {
        name: F.col(alias) for name, alias in right_aliases.items() if name not in on
    }
    joined_df = keyed_df.join(
        lookup_df.toDF(*right_aliases.values()), join_conditions, "left"
    )
    return joined_df.withColumns(value_cols).drop(
        *left_aliases.values(), *right_aliases.values()
    )


def document_key() -> dict[str, Column]:
    """Return a composite key that distinguishes documents even when ids are null or duplicated."""
    return {"doc_id": F.col("doc_id").cast("long"), "version": F.xxhash64("text")}


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by a hash of `keys`.

    Rows are pre-filtered within each partition, so the final task sees only about `2 * max_rows` rows.
    """
    key_hash = F.xxhash64(*keys)
    candidates_df = df.where(F.pmod(key_hash, F.lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates_df.orderBy(key_hash, *keys).limit(max_rows)


def _deduplicate_labels(labels: DataFrame, label_col: str) -> DataFrame:
    valid_df = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def distinct_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `text`, its hash `version` and a boolean `label` for at most `max_examples` distinct labelled texts.

    Texts are deduplicated before sampling. Null ids and labels are ignored, and a text is
    positive if any of its ids has a positive label.
    """
    hashed_df = docs.select(
        "doc_id", "text", document_key()["version"].alias("version")
    )
    by_version = (
        hashed_df.drop("text")
        .join(_deduplicate_labels(labels, label_col), "doc_id")
        .groupBy("version")
    )
    deduped_df = checkpoint(
        by_version.agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    sample_df = hashed_df.join(
        F.broadcast(bounded_sample(deduped_df, max_examples, "version")),
        ["doc_id", "version"],
    )
    return sample_df.groupBy("version", "label").agg(F.min("text").alias("text"))
