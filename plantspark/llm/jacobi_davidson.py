"""Matrix-free Jacobi-Davidson solver for the largest eigenpairs of a symmetric matrix.

See Sleijpen and van der Vorst, "A Jacobi-Davidson Iteration Method for Linear Eigenvalue Problems",
1996, and Paige and Saunders, "Solution of Sparse Indefinite Systems of Linear Equations", 1975.

Each matrix product scans a distributed table, at a cost nearly independent of the number of vectors.
All requested pairs are therefore corrected as a block, with one product per step of the inner solver.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Multiplies the matrix by each column of the input.
MatrixProduct = Callable[[np.ndarray], np.ndarray]

_EPSILON = np.finfo(float).eps

# Extra pairs to correct, so that a small eigengap after the last requested pair does not slow convergence.
_GUARD_VECTORS = 8

# Search subspace sizes, in blocks: the limit that triggers a restart, and the size retained after one.
_MAX_BLOCKS, _KEPT_BLOCKS = 6, 3


class Eigenpairs(NamedTuple):
    """Descending `values`, their unit `vectors` as columns, and the norms of their `residuals`."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def residual_tolerance(size: int) -> float:
    """Return the residual expected from rounding error at this matrix size, relative to the largest eigenvalue."""
    return 8 * _EPSILON * np.sqrt(size)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning zero for zero denominators, which occur once a recurrence has solved its system."""
    return numerator / np.where(denominator == 0, np.inf, denominator)


def minres(
    matmul: MatrixProduct, rhs: np.ndarray, steps: int, reduction: float = 0.0
) -> np.ndarray:
    """Return the minimum-residual solution for each column of `rhs` in a Krylov subspace of dimension `steps`.

    `matmul` may apply a different symmetric matrix to each column. The iteration stops early once
    every relative residual is at most `reduction`.
    """
    residuals = rhs_norms = np.linalg.norm(rhs, axis=0)
    lanczos = _safe_divide(rhs, rhs_norms)
    beta = np.zeros_like(rhs_norms)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(rhs)
    cosine = prev_cosine = np.ones_like(rhs_norms)
    sine = prev_sine = np.zeros_like(rhs_norms)
    for _ in range(steps):
        if np.all(np.abs(residuals) <= reduction * rhs_norms):
            break
        next_lanczos = matmul(lanczos) - beta * prev_lanczos
        alpha = np.sum(lanczos * next_lanczos, axis=0)
        next_lanczos -= alpha * lanczos
        next_beta = np.linalg.norm(next_lanczos, axis=0)

        # Apply the last two Givens rotations to the new column of the tridiagonal matrix.
        second_superdiag = prev_sine * beta
        superdiag = sine * alpha + cosine * prev_cosine * beta
        rotated_diag = cosine * alpha - sine * prev_cosine * beta
        pivot = np.hypot(rotated_diag, next_beta)
        prev_cosine = cosine
        cosine = _safe_divide(rotated_diag, pivot)
        prev_sine = sine
        sine = _safe_divide(next_beta, pivot)

        next_direction = _safe_divide(
            lanczos - superdiag * direction - second_superdiag * prev_direction, pivot
        )
        prev_direction = direction
        direction = next_direction
        solution = solution + cosine * residuals * next_direction
        residuals = -sine * residuals
        prev_lanczos = lanczos
        lanczos = _safe_divide(next_lanczos, next_beta)
        beta = next_beta
    return solution


def _project_out(vectors: np.ndarray, orthonormal_basis: np.ndarray) -> np.ndarray:
    return vectors - orthonormal_basis @ (orthonormal_basis.T @ vectors)


def _orthonormalize(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize `candidates` against the orthonormal `basis`, dropping numerically dependent directions."""
    new_basis = _safe_divide(candidates, np.linalg.norm(candidates, axis=0))
    for cutoff in (np.sqrt(_EPSILON), 0.5):
        left_vectors, singular_values, _ = np.linalg.svd(
            _project_out(new_basis, basis), full_matrices=False
        )
        new_basis = left_vectors[:, singular_values > cutoff]
    return new_basis


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the descending Ritz values of an orthonormal basis, the Ritz vectors and their images under the matrix."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


def _solve_correction_equations(
    matmul: MatrixProduct,
    values: np.ndarray,
    residuals: np.ndarray,
    ritz_vectors: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve P (A - value) P t = -residual for each pair, where P projects out all `ritz_vectors`."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        return _project_out(matmul(vectors) - values * vectors, ritz_vectors)

    return minres(
        apply_projected_operator,
        -_project_out(residuals, ritz_vectors),
        steps,
        reduction=0.01,
    )


def largest_eigenpairs(
    matmul: MatrixProduct,
    size: int,
    num_pairs: int,
    max_inner_steps: int = 8,
    max_iterations: int = 200,
) -> Eigenpairs:
    """Compute the `num_pairs` largest eigenpairs of a matrix with `size` rows, to within `residual_tolerance`.

    The leading Ritz pairs are locked as they converge. Early corrections use few inner steps, since
    solving exactly for an inaccurate Ritz value would steer towards an interior eigenvalue.
    """
    num_pairs = min(num_pairs, size)
    block_size = min(num_pairs + _GUARD_VECTORS, size)
    locked, locked_values = np.empty((size, 0)), np.empty(0)
    basis, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(size, block_size)))
    images = matmul(basis)

    for iteration in range(1, max_iterations + 1):
        values, basis, images = _rayleigh_ritz(basis, images)
        residuals = _project_out(images - values * basis, locked)
        tolerance = (
            residual_tolerance(size) * np.abs(np.append(locked_values, values)).max()
        )
        num_converged = np.cumprod(np.linalg.norm(residuals, axis=0) <= tolerance).sum()
        locked, locked_values = np.hstack(
            [locked, basis[:, :num_converged]]
        ), np.append(locked_values, values[:num_converged])
        values, basis, images, residuals = (
            array[..., num_converged:] for array in (values, basis, images, residuals)
        )
        if (
            np.count_nonzero(locked_values >= values.max(initial=-np.inf) - tolerance)
            >= num_pairs
        ):
            # Recompute the product to get the true residuals, without rounding error accumulated over restarts.
            values, vectors, images = (
                array[..., :num_pairs]
                for array in _rayleigh_ritz(locked, matmul(locked))
            )
            return Eigenpairs(
                values, vectors, np.linalg.norm(images - values * vectors, axis=0)
            )

        if len(values) + block_size > _MAX_BLOCKS * block_size:
            basis, images = (
                array[:, : _KEPT_BLOCKS * block_size] for array in (basis, images)
            )
        full_basis = np.hstack([locked, basis])
        ritz_vectors = np.hstack([locked, basis[:, :block_size]])
        steps = min(iteration + 1, max_inner_steps)
        new_basis = _orthonormalize(
            _solve_correction_equations(
                matmul,
                values[:block_size],
                residuals[:, :block_size],
                ritz_vectors,
                steps,
            ),
            full_basis,
        )
        if not new_basis.size:
            new_basis = _orthonormalize(
                np.random.default_rng(iteration).normal(size=(size, block_size)),
                full_basis,
            )
        basis, images = np.hstack([basis, new_basis]), np.hstack(
            [images, matmul(new_basis)]
        )
    raise ArithmeticError(
        f"{num_pairs - len(locked_values)} eigenpairs have not converged in {max_iterations} iterations"
    )
