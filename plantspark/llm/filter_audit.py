"""Report how document filters overlap and what each one removes under every filter order.

The corpus is read only to evaluate the filters. Each group (`part`) is then reduced to a contingency
tensor with one pass/fail axis per filter. Every metric is a contraction of that tensor: along each
axis, a vector selects passing, failing or all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import find_runs, segment_sums
from plantspark.llm.frames import (
    with_arrow_columns,
    look_up,
    map_partitions,
    temp_column_name,
)
from plantspark.llm.words import TokenizedBatch, make_byte_mask_table

# Boolean columns added by `flag_failures`.
FILTER_NAMES = ("too_short", "repetitive", "shouting", "has_symbol", "is_copy")

# The number of orders grows factorially: seven filters already have 5,040.
_MAX_FILTERS = 7

# Selector vectors for contracting one filter's axis.
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)

_UPPERCASE_BYTES = make_byte_mask_table(bytes(range(ord("A"), ord("Z") + 1)))


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for the text filters. Ratios are percentages, and a text exactly at a threshold passes."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    banned_symbols: str = "#$%&*|"


def _evaluate_text_filters(texts: pa.Array, limits: FilterThresholds) -> Sequence:
    words = TokenizedBatch(texts)
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    doc_word_keys = np.sort(words.owners << 32 | word_ids)
    distinct_counts = np.bincount(
        doc_word_keys[find_runs(doc_word_keys)[0]] >> 32, minlength=len(texts)
    )
    uppercase_counts = segment_sums(
        words.classify(_UPPERCASE_BYTES), words.text_offsets
    )
    is_banned_symbol = words.classify(
        make_byte_mask_table(limits.banned_symbols.encode("ascii"))
    )
    text_lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)
    return (
        words.counts < limits.min_words,
        100 * distinct_counts < limits.min_distinct_percent * words.counts,
        100 * uppercase_counts > limits.max_capital_percent * text_lengths,
        segment_sums(is_banned_symbol, words.text_offsets, bool),
    )


def flag_failures(
    docs: DataFrame, limits: FilterThresholds = FilterThresholds()
) -> DataFrame:
    """Add a non-null boolean column for each of five common filters, true if the document fails it.

    `too_short` checks the word count, `repetitive` the ratio of distinct words (case-sensitive),
    `shouting` the ratio of A-Z to all code points, and `has_symbol` the presence of a banned symbol.
    `is_copy` is true if a document with a smaller id has the same text, compared by SHA-256. Null text
    is treated as empty, so it duplicates an empty text. Rows with the same id are not duplicates of
    each other, and rows with a null id are excluded from duplicate detection.
    """
    join_key = {
        "digest": F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)),
        "doc_id": F.col("doc_id"),
    }
    is_canonical_col = temp_column_name()
    canonical_ids = docs.groupBy(join_key["digest"].alias("digest")).agg(
        F.min("doc_id").alias("doc_id")
    )
    schema = ", ".join(f"{name} boolean" for name in FILTER_NAMES[:-1])
    flagged_docs = with_arrow_columns(
        docs, partial(_evaluate_text_filters, limits=limits), schema
    )
    # Including the id in the join key avoids skew by spreading duplicates of one text across tasks.
    joined_docs = look_up(
        flagged_docs, canonical_ids.withColumn(is_canonical_col, F.lit(True)), join_key
    )
    return joined_docs.withColumn(
        "is_copy", F.isnotnull("doc_id") & F.isnull(is_canonical_col)
    ).drop(is_canonical_col)


def contingency_tables(
    docs: DataFrame,
    failure_conditions: Sequence[Column | str],
    part: Column | str,
    tracked: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the non-empty contingency table `cells` for each `part`, as structs of `cell` index and `counts`.

    The index is a bitmask of failed filters, with the first filter as the most significant bit.
    `counts` holds the cell's total document count, followed by one count per `tracked` condition.
    """

    def null_to_false(condition: Column | str) -> Column:
        return F.coalesce(condition, F.lit(False))

    cell_index = sum(
        null_to_false(condition).cast("int") * (1 << bit)
        for bit, condition in enumerate(reversed(failure_conditions))
    )
    counts = F.array(
        F.count("*"), *(F.count_if(null_to_false(condition)) for condition in tracked)
    )
    return (
        docs.groupBy(part, cell_index)
        .agg(counts)
        .toDF("part", "cell", "counts")
        .groupBy("part")
        .agg(F.collect_list(F.struct("cell", "counts")).alias("cells"))
    )


def _contract_tensor(tensor: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    """Contract the tensor with each row of per-filter selectors, keeping its first axis (the count type)."""
    count_axis = 0
    row_axis = 1
    filter_axes = range(2, tensor.ndim + 1)
    operands = (
        operand
        for axis in filter_axes
        for operand in (selectors[:, axis - 2], [row_axis, axis])
    )
    return np.einsum(
        tensor, [count_axis, *filter_axes], *operands, [count_axis, row_axis]
    )


def _compute_step_counts(
    batches: Iterator[pa.RecordBatch], names: Sequence[str], separator: str
) -> Iterator[Sequence]:
    num_filters = len(names)
    orders = np.repeat(list(permutations(range(num_filters))), num_filters, axis=0)
    steps = np.tile(np.arange(num_filters), math.factorial(num_filters))
    step_filters = orders[np.arange(len(orders)), steps]
    order_names = pa.array(
        [separator.join(names[index] for index in order) for order in orders]
    )
    relative_positions = np.sign(np.argsort(orders, axis=1) - steps[:, None])

    def build_selectors(before: tuple, current: tuple, after: tuple) -> np.ndarray:
        """Pick a selector per output row and filter, by whether the filter runs before, at or after the row's step."""
        return np.array([before, current, after])[1 + relative_positions]

    for batch in batches:
        for row_index, cells in enumerate(batch["cells"].to_pylist()):
            counts = np.zeros((len(cells[0]["counts"]), 2**num_filters), np.int64)
            for cell in cells:
                counts[:, cell["cell"]] = cell["counts"]
            tensor = counts.reshape(-1, *[2] * num_filters)
            kept_counts = _contract_tensor(
                tensor, build_selectors(before=_PASS, current=_PASS, after=_ALL)
            )
            removed_counts = _contract_tensor(
                tensor, build_selectors(before=_PASS, current=_FAIL, after=_ALL)
            )
            failure_counts = _contract_tensor(
                tensor, build_selectors(before=_ALL, current=_FAIL, after=_ALL)
            )
            unique_failure_counts = _contract_tensor(
                tensor, build_selectors(before=_PASS, current=_FAIL, after=_PASS)
            )
            shapley = (
                removed_counts[0] @ np.eye(num_filters, dtype=np.int64)[step_filters]
            )
            yield (
                batch["part"].take(np.full(len(orders), row_index)),
                order_names,
                steps + 1,
                pa.array(names).take(step_filters),
                kept_counts[0],
                removed_counts[0],
                failure_counts[0] - removed_counts[0],
                unique_failure_counts[0],
                shapley[step_filters],
                *removed_counts[1:],
            )


def audit_filters(
    docs: DataFrame,
    failure_conditions: Mapping[str, Column | str],
    part: Column | str,
    tracked: Mapping[str, Column | str] | None = None,
    separator: str = " > ",
) -> DataFrame:
    """Return document counts, including zeros, with one row per `part`, `filter_order` and 1-based `step`.

    `failure_conditions` maps each filter's name to the condition under which it removes a document.
    `filter_order` is the names joined by `separator`, and `filter` is the one applied at this step.
    `kept` counts the documents remaining after the step and `removed` those it drops. `redundant` counts
    those that fail this filter but were dropped earlier, and `unique_fails` those that fail only this
    filter. `shapley` sums the filter's `removed` over all orders; divide by the number of orders to get
    its Shapley value. Each `tracked` entry adds a column counting removed documents that meet its condition.

    Null conditions are treated as false, a null `part` forms its own group, and duplicate rows are each
    counted. An empty input produces no rows.
    """
    if not 0 < len(failure_conditions) <= _MAX_FILTERS:
        raise ValueError(f"an audit takes 1 to {_MAX_FILTERS} filters")
    tracked = tracked or {}
    tables = contingency_tables(
        docs, list(failure_conditions.values()), part, list(tracked.values())
    )
    count_cols = ("kept", "removed", "redundant", "unique_fails", "shapley", *tracked)
    schema = f"part {dict(tables.dtypes)['part']}, filter_order string, step int, filter string, "
    compute_counts = partial(
        _compute_step_counts, names=list(failure_conditions), separator=separator
    )
    return map_partitions(
        tables,
        compute_counts,
        schema + ", ".join(f"`{name}` long" for name in count_cols),
    )
