"""Test whitening and its eigensolver against dense linear algebra references."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantspark.llm import queries, whitening
from plantspark.llm.jacobi_davidson import (
    largest_eigenpairs,
    minres,
    residual_tolerance,
)

RNG = np.random.default_rng(7)

SPECTRA = {
    "flat": 1 + RNG.random(400) / 10,
    "falling": 1 / np.arange(1, 401),
    "steep": 0.6 ** np.arange(200),
    "repeated": np.repeat([5.0, 3.0, 1.0], [7, 20, 173]),
    "nearly repeated": np.append(2 + 1e-9 * np.arange(30), RNG.random(170)),
    "low rank": np.append([4.0, 2.0, 1.0], np.zeros(97)),
    "zero": np.zeros(50),
    "smaller than the block": np.array([3.0, 1.0, 2.0]),
}


def make_embeddings_df(spark, vectors, element_type=pa.float64()):
    ids = pa.array(range(len(vectors)), pa.int64())
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(element_type))}
        )
    )


def collect_whitened(df, model, column="whitened"):
    return [row[column] for row in sorted(whitening.whiten(df, model).collect())]


def test_minres_minimizes_residual_over_krylov_subspace():
    matrix = RNG.normal(size=(30, 30))
    matrix, rhs_matrix = matrix + matrix.T, np.column_stack(
        [RNG.normal(size=(30, 2)), np.zeros(30)]
    )
    solutions = minres(matrix.__matmul__, rhs_matrix, steps=5)
    for rhs, solution in zip(rhs_matrix.T, solutions.T):
        krylov = np.column_stack(
            [np.linalg.matrix_power(matrix, power) @ rhs for power in range(5)]
        )
        assert solution == pytest.approx(
            krylov @ np.linalg.lstsq(matrix @ krylov, rhs)[0]
        )


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenpairs_converge_to_double_precision(name):
    spectrum = SPECTRA[name]
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum),) * 2)
    )
    matrix = rotation * spectrum @ rotation.T
    eigenvalues, eigenvectors, residuals = largest_eigenpairs(
        matrix.__matmul__, len(spectrum), 12
    )
    tolerance = 2 * residual_tolerance(len(spectrum)) * spectrum.max()
    assert eigenvalues == pytest.approx(
        np.sort(spectrum)[::-1][:12], rel=0, abs=tolerance
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )
    assert (
        max(
            np.linalg.norm(
                matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0
            ).max(),
            residuals.max(),
        )
        <= tolerance
    )


def test_eigensolver_raises_when_max_iterations_exceeded():
    with pytest.raises(ArithmeticError, match="not converged"):
        largest_eigenpairs(
            np.diag(SPECTRA["flat"]).__matmul__, 400, 3, max_iterations=2
        )


def test_whitening_matches_dense_svd_for_vectors_with_large_offset(spark):
    points = RNG.normal(size=(600, 30)) * 0.8 ** np.arange(30) + 1e7
    df = make_embeddings_df(spark, points.tolist()).repartition(3)
    model = whitening.fit(df, components=3)

    centred = points - 1e7 - (points - 1e7).mean(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
    actual = np.array(collect_whitened(df, model))
    assert actual == pytest.approx(
        left_vectors[:, :3] * np.sign(left_vectors[0, :3] * actual[0]) * math.sqrt(600),
        abs=1e-7,
    )
    assert model.explained == pytest.approx(
        singular_values[:3] ** 2 / np.sum(singular_values**2), rel=1e-12
    )
    assert 0 < model.identity_error < 1e-12


def test_excludes_invalid_vectors_and_counts_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0],
        [1.0, 2.0, 3.0],
    ]
    df = make_embeddings_df(spark, [*[[0.0, 5.0]] * 4, [5.0, 5.0], *invalid_vectors])
    df = df.withColumns(
        dict.fromkeys(["length", "rows", "block", "cell", "whitened"], F.lit("mine"))
    )
    model = whitening.fit(df)
    assert (model.count, model.variances.tolist()) == (5, [pytest.approx(4)])
    assert collect_whitened(df, model) == [
        *[[pytest.approx(-0.5)]] * 4,
        [pytest.approx(2)],
        *[None] * 7,
    ]
    assert set(collect_whitened(df, model, "block")) == {"mine"} and set(
        collect_whitened(df, model, "deviation")
    ) == {None}


def test_output_has_identity_covariance_despite_dimension_and_variance_ties(spark):
    square_vertices = [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]]
    df = make_embeddings_df(spark, square_vertices + [[5.0]] * 4)
    actual = collect_whitened(df, whitening.fit(df))
    assert (
        np.cov(actual[:4], rowvar=False, bias=True) == pytest.approx(np.eye(2))
        and actual[4:] == [None] * 4
    )


@pytest.mark.parametrize(
    "lists",
    [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 7],
    ids=["empty", "null", "one", "equal"],
)
def test_zero_variance_input_yields_no_components(spark, lists):
    df = make_embeddings_df(spark, lists)
    model = whitening.fit(df)
    assert len(model.variances) == model.identity_error == 0
    assert collect_whitened(df, model) == [vector and [] for vector in lists]


def test_fixed_point_deviations_are_exact_or_null_on_overflow(spark):
    df = whitening.to_fixed_point(
        make_embeddings_df(
            spark, [[-0.01, 0.5], [1.0, 1.5e7], [1e300, 0.0], [None], None]
        ),
        64,
        10,
    )
    assert [row.embedding for row in sorted(df.collect())] == [
        [9, 42],
        [74, 960_000_010],
        None,
        None,
        None,
    ]
    model = whitening.fit(df)
    assert (
        collect_whitened(df, model, "deviation")
        == [65**2 + 959_999_968**2] * 2 + [None] * 3
    )
    assert collect_whitened(
        make_embeddings_df(spark, [[0, 2**40]], pa.int64()), model, "deviation"
    ) == [None]


def test_no_precision_loss_when_sums_exceed_double_precision(spark):
    deltas = np.random.default_rng(3).integers(-99, 99, (301, 4))
    df = make_embeddings_df(
        spark, (deltas + 2**52 + 1).tolist(), pa.int64()
    ).repartition(3)
    model = whitening.fit(df)
    assert (
        collect_whitened(df, model, "deviation")
        == np.sum((301 * deltas - deltas.sum(axis=0)) ** 2, axis=1).tolist()
    )
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(deltas.T, bias=True))[::-1], rel=1e-12
    )


def test_deviations_are_exact_for_trillion_vector_model(spark):
    vectors = [[1_000_050, 999_901], [1_000_000, 1_000_003]]
    count = 10**12 + 1
    df = make_embeddings_df(spark, vectors, pa.int64())
    sums = [count * 10**6 + 123_456_789_012, count * 10**6 - 7]
    mean = whitening.Mean(count, np.full(2, 1e6), np.array([123_456_789_012.0, -7.0]))
    expected = [
        sum((count * entry - total) ** 2 for entry, total in zip(vector, sums))
        for vector in vectors
    ]
    assert (
        collect_whitened(df, replace(whitening.fit(df), mean=mean), "deviation")
        == expected
        and min(expected) > 2**63
    )


def test_whitened_embeddings_matches_dense_svd(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    input_rows = sorted(queries.read_table(spark, data_dir, "embeddings").collect())
    points = (
        np.floor(64 * np.array([row.embedding for row in input_rows])).astype(int)
        + 1_000_000
    )
    scaled = len(points) * points - points.sum(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(
        scaled / len(points), full_matrices=False
    )

    report_pdf = (
        queries.whitened_embeddings(spark, data_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    actual = {
        column: report_pdf[column].to_numpy().reshape(len(points), 32)
        for column in report_pdf
    }
    signs = np.sign(np.sum(left_vectors[:, :32] * actual["whitened"], axis=0))
    assert (
        np.abs(
            actual["whitened"] - left_vectors[:, :32] * signs * math.sqrt(len(points))
        ).max()
        < 1e-10
    )
    assert actual["explained"][-1] == pytest.approx(
        singular_values[:32] ** 2 / np.sum(singular_values**2), rel=1e-12
    )
    assert (actual["deviation"].T == np.sum(scaled**2, axis=1)).all() and (
        actual["n"] == len(points)
    ).all()
    assert (
        actual["component"][0].tolist() == list(range(1, 33))
        and actual["identity_error"].max() < 1e-12
    )


def test_whitened_embeddings_returns_no_rows_for_empty_input(spark, tmp_path):
    make_embeddings_df(spark, [], pa.float32()).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    report_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert report_df.isEmpty() and dict(report_df.dtypes)["explained"] == "double"
