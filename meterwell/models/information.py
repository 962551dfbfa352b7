"""Covariance and standard errors of parameter estimates, computed from the Fisher information matrix."""

import numpy as np

# The matrix is singular if, after scaling to a unit diagonal, an eigenvalue is at most this fraction of the largest.
SINGULAR_TOLERANCE = 1e-14


def invert_information(information: np.ndarray) -> np.ndarray:
    """Invert a symmetric matrix, rescaling it to handle differing parameter units. Return all NaN if it is singular."""
    if np.isfinite(information).all():
        eigenvalues, eigenvectors, scale = _scaled_eigendecomposition(information)
        if np.abs(eigenvalues).min() > SINGULAR_TOLERANCE * np.abs(eigenvalues).max():
            return (
                (eigenvectors / eigenvalues) @ eigenvectors.T / np.outer(scale, scale)
            )
    return np.full_like(information, np.nan)


def is_positive_definite(information: np.ndarray) -> bool:
    """Return whether the matrix is positive definite, meaning the likelihood decreases in every direction."""
    eigenvalues, _, _ = _scaled_eigendecomposition(information)
    return bool(eigenvalues.min() > SINGULAR_TOLERANCE * eigenvalues.max())


def standard_errors(
    information: np.ndarray, jacobian: np.ndarray
) -> list[float | None]:
    """Return delta-method standard errors of parameter functions, or ``None`` where the variance is not positive."""
    variances = np.einsum(
        "ij,jk,ik->i", jacobian, invert_information(information), jacobian
    )
    return [
        float(np.sqrt(variance)) if variance > 0 else None for variance in variances
    ]


def _scaled_eigendecomposition(
    information: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scale = np.sqrt(np.abs(np.diag(information)))
    scale[scale == 0] = 1
    return *np.linalg.eigh(information / np.outer(scale, scale)), scale
