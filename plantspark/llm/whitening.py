"""PCA whitening: centre embeddings and project them onto principal components scaled to unit variance.

The covariance matrix is never formed. Vectors are materialized once as dense blocks, and each covariance
product takes one pass over them, with every task centring its rows before multiplying.
This keeps memory linear in the number of dimensions and avoids precision loss from a large common offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.llm.arrays import lengths_to_offsets, segment_sums
from plantspark.llm.frames import with_arrow_columns, map_partitions, temp_column_name
from plantspark.llm.jacobi_davidson import largest_eigenpairs, residual_tolerance
from plantspark.sources.scratch import materialize, scratch_scope

# Approximate number of values per block. Kept small because Spark reads a few thousand rows at a time.
_BLOCK_ENTRIES = 1 << 12

# Dot products at or above this magnitude may have overflowed a long.
_LONG_LIMIT = 2.0**63 * (1 - 1e-9)


@dataclass(frozen=True)
class Mean:
    """The mean of `count` vectors, stored as the rounded mean (`whole`) and the sum of residuals (`excess`).

    Both parts stay exact even when the sum of many integer vectors exceeds double precision.
    """

    count: int
    whole: np.ndarray
    excess: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Subtract the mean from `rows`, integer part first to avoid losing precision."""
        centred = rows - self.whole
        centred -= self.excess / self.count
        return centred


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted to vectors with the given `mean`.

    The columns of `components` are unit eigenvectors of the covariance, in descending order of `variances`.
    `residuals` holds the eigenpair residuals, and `total_variance` is the trace of the covariance.
    `identity_error` is the maximum absolute difference between the identity matrix and the covariance
    of the whitened vectors, measured in a separate pass.
    """

    mean: Mean
    components: np.ndarray
    variances: np.ndarray
    residuals: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def count(self) -> int:
        return self.mean.count

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


class _VectorBatch:
    """A batch of numeric vectors. `lengths` is 0 for a vector that is null or has a null or non-finite entry."""

    def __init__(self, lists: pa.Array) -> None:
        self.entries = (
            lists.flatten().to_numpy(zero_copy_only=False).astype(float, copy=False)
        )
        self.offsets = lengths_to_offsets(
            pc.list_value_length(lists).fill_null(0).to_numpy()
        )
        self.spoilt = segment_sums(~np.isfinite(self.entries), self.offsets, bool)
        self.lengths = np.where(self.spoilt, 0, np.diff(self.offsets))

    def matrix(self, dim: int) -> np.ndarray:
        """Return the valid vectors of length `dim` as matrix rows. `dim` must be positive."""
        starts = self.offsets[:-1][self.lengths == dim]
        if len(starts) * dim == len(self.entries):
            return self.entries.reshape(-1, dim)
        return self.entries[starts[:, None] + np.arange(dim)]


def _quantize_batch(lists: pa.Array, scale: int, offset: int) -> Sequence:
    vectors = _VectorBatch(lists)
    with np.errstate(over="ignore"):
        quantized = np.floor(scale * vectors.entries)
    out_of_range = ~(np.abs(quantized) + abs(offset) < 2.0**53)
    entries = np.where(out_of_range, 0, quantized).astype(np.int64) + offset
    null_mask = segment_sums(
        out_of_range, vectors.offsets, bool
    ) | lists.is_null().to_numpy(zero_copy_only=False)
    return [
        pa.ListArray.from_arrays(vectors.offsets, entries, mask=pa.array(null_mask))
    ]


def to_fixed_point(
    df: DataFrame, scale: int, offset: int = 0, vector_col: str = "embedding"
) -> DataFrame:
    """Quantize each entry c to the long floor(`scale` * c) + `offset`, so that vector sums are exact.

    A vector becomes null if any entry is null, is non-finite, or would exceed 2^53, the limit for
    representing integers exactly as doubles.
    """
    return with_arrow_columns(
        df,
        partial(_quantize_batch, scale=scale, offset=offset),
        f"`{vector_col}` array<long>",
        [vector_col],
    )


def _iter_matrix_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for batch in batches:
        vectors = _VectorBatch(batch.column(0))
        for dim in np.unique(vectors.lengths[vectors.lengths > 0]):
            matrix = vectors.matrix(dim)
            rows_per_block = max(_BLOCK_ENTRIES // dim, 1)
            blocks = np.split(
                matrix, range(rows_per_block, len(matrix), rows_per_block)
            )
            yield np.full(len(blocks), dim), list(map(len, blocks)), [
                block.tobytes() for block in blocks
            ]


def _sum_over_blocks(
    blocks: DataFrame, dim: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the result of `block_fn` over all blocks. Each task emits a partial sum for Spark to aggregate."""
    zero = block_fn(np.empty((0, dim)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        matrices = (
            np.frombuffer(b"".join(batch["block"].to_pylist())).reshape(-1, dim)
            for batch in batches
        )
        yield np.arange(zero.size), sum(map(block_fn, matrices), zero).ravel()

    cell_sums = (
        map_partitions(blocks.select("block"), sum_partition, "cell int, share double")
        .groupBy("cell")
        .sum("share")
    )
    indices, totals = (column.to_numpy() for column in cell_sums.toArrow().columns)
    return np.bincount(indices, totals, zero.size).reshape(zero.shape)


def _fit_blocks(blocks: DataFrame, dim: int, count: int, components: int) -> Whitening:
    rounded_mean = np.round(
        _sum_over_blocks(blocks, dim, partial(np.sum, axis=0)) / count
    )
    mean = Mean(
        count,
        rounded_mean,
        _sum_over_blocks(blocks, dim, lambda rows: np.sum(rows - rounded_mean, axis=0)),
    )

    def average_over_centred_rows(
        block_fn: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        return (
            _sum_over_blocks(blocks, dim, lambda rows: block_fn(mean.centred(rows)))
            / count
        )

    def multiply_by_covariance(vectors: np.ndarray) -> np.ndarray:
        return average_over_centred_rows(lambda rows: rows.T @ (rows @ vectors))

    eigenpairs = largest_eigenpairs(multiply_by_covariance, dim, components)
    noise_floor = 16 * residual_tolerance(dim) * eigenpairs.values[0] + np.sum(
        (residual_tolerance(count) * mean.excess / count) ** 2
    )
    variances, vectors, residuals = (
        array[..., eigenpairs.values > noise_floor] for array in eigenpairs
    )
    vectors = vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(len(variances))]
    )

    def sum_second_moments(rows: np.ndarray) -> np.ndarray:
        whitened = rows @ vectors / np.sqrt(variances)
        return np.append(np.vdot(rows, rows), whitened.T @ whitened)

    moments = average_over_centred_rows(sum_second_moments)
    identity_error = np.abs(moments[1:] - np.eye(len(variances)).ravel()).max(initial=0)
    return Whitening(
        mean, vectors, variances, residuals, float(moments[0]), float(identity_error)
    )


def fit(
    df: DataFrame, components: int = 32, vector_col: str = "embedding"
) -> Whitening:
    """Fit up to `components` principal components to all valid vectors, to double precision.

    A vector is valid if all its entries are finite and it has the most common length among such vectors,
    with ties going to the longer. Null and empty vectors are invalid. Rows are not deduplicated, and the
    population covariance is used. Zero-variance directions cannot be whitened and are dropped, so few or
    identical vectors yield fewer components, and an empty table yields none. Each component's entry of
    largest magnitude is positive. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    if components < 1:
        raise ValueError("whitening needs at least one component")
    with scratch_scope(df.sparkSession):
        blocks = materialize(
            map_partitions(
                df.select(vector_col),
                _iter_matrix_blocks,
                "length int, rows long, block binary",
            )
        )
        counts_by_dim = blocks.groupBy("length").agg(F.sum("rows").alias("rows"))
        if (
            most_common := counts_by_dim.agg(F.max(F.struct("rows", "length"))).first()[
                0
            ]
        ) is None:
            empty = np.empty(0)
            return Whitening(
                Mean(0, empty, empty), np.empty((0, 0)), empty, empty, 0.0, 0.0
            )
        count, dim = most_common
        return _fit_blocks(
            blocks.filter(F.col("length") == dim), dim, count, components
        )


def _whiten_batch(lists: pa.Array, model: Whitening) -> Sequence:
    """Return each whitened vector, plus the dot products d.d and d.excess as exact longs, for d = x - mean.whole."""
    vectors = _VectorBatch(lists)
    mean = model.mean
    dim = len(model.mean.whole)
    is_valid = (vectors.lengths == dim) & (dim > 0)
    if not is_valid.any():
        return [pa.nulls(len(lists))] * 3
    rows = vectors.matrix(dim)
    projected = mean.centred(rows) @ model.components / np.sqrt(model.variances)
    whitened = pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * len(model.variances), projected.ravel()
    )

    differences = rows - mean.whole
    max_product = np.maximum(
        np.vecdot(differences, differences), np.abs(differences @ mean.excess)
    )
    is_exact = (
        pa.types.is_integer(lists.type.value_type)
        & (max_product < _LONG_LIMIT)
        & (np.abs(rows).max(axis=1) < 2.0**53)
    )
    with np.errstate(invalid="ignore"):
        differences, excess = differences.astype(np.int64), mean.excess.astype(np.int64)
    products = (
        pa.array(np.vecdot(differences, other), mask=~is_exact)
        for other in (differences, excess)
    )
    indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
    return [column.take(indices) for column in (whitened, *products)]


def _deviation_score(mean: Mean, squared_norm_col: str, cross_term_col: str) -> Column:
    """Compute |n * x - S|^2 by expanding |n * d - excess|^2, so only its three terms need more digits than a long."""

    def to_decimal(value: Column | int) -> Column:
        return (F.lit(str(value)) if isinstance(value, int) else value).try_cast(
            "decimal(38, 0)"
        )

    constant = sum(int(excess) ** 2 for excess in mean.excess)
    inner = F.try_subtract(
        F.try_multiply(to_decimal(mean.count), to_decimal(F.col(squared_norm_col))),
        2 * to_decimal(F.col(cross_term_col)),
    )
    return F.try_add(
        F.try_multiply(to_decimal(mean.count), inner), to_decimal(constant)
    )


def whiten(df: DataFrame, model: Whitening, vector_col: str = "embedding") -> DataFrame:
    """Add `whitened`, with one entry per component, and `deviation`. Both are null for invalid vectors.

    `deviation` ranks integer vectors by distance from the mean with no rounding error. It is the sum of
    (n * x - S)^2 over all dimensions, where n is the model's count and S its sums. The 38-digit decimal
    supports trillions of rows. It is null for non-integer vectors and for outliers that would
    overflow. Rows are processed independently, so IDs may be null or duplicated.
    """
    squared_norm_col = temp_column_name()
    cross_term_col = temp_column_name()
    schema = f"whitened array<double>, {squared_norm_col} long, {cross_term_col} long"
    whitened = with_arrow_columns(
        df, partial(_whiten_batch, model=model), schema, [vector_col]
    )
    return whitened.withColumn(
        "deviation", _deviation_score(model.mean, squared_norm_col, cross_term_col)
    ).drop(squared_norm_col, cross_term_col)
