"""A linear mixed model with correlated random effects per entity, fitted by restricted maximum likelihood (REML).

Entities are independent, so Spark computes the log-likelihood and its derivatives as sums over entities;
only matrices sized by the number of terms are collected to the driver. The random-effects covariance, relative
to the residual variance, is parameterised as ``factor @ factor.T`` to keep it positive semidefinite. The factor
is optimised by Newton's method (Lindstrom and Bates, 1988), which takes about ten iterations where the EM
algorithm takes hundreds. This matters because every iteration is a Spark job.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from meterwell.models.blocks import RANK_TOLERANCE, EntityBlocks, Statistics, add
from meterwell.models.information import is_positive_definite, standard_errors
from meterwell.reporting import log

# Each iteration evaluates every combination of damping and step length in a single pass, and keeps the best.
DAMPINGS = (1e-3, 3e-2, 1.0)
STEP_LENGTHS = (0.25, 1.0, 2.0, 6.0)

# The variance components' information needs one matrix per entity and parameter, so use small batches to limit memory.
ENTITY_BATCH_SIZE = 128


class VarianceErrors(NamedTuple):
    """Standard errors of each covariance and the residual variance, from the (observed, expected) information.

    ``definite`` indicates whether the observed information is positive definite. It may not be when the
    random-effects covariance is nearly singular, in which case any undefined standard errors are ``None``.
    """

    covariance: dict[tuple[str, str], tuple[float | None, float | None]]
    residual_variance: tuple[float | None, float | None]
    definite: bool


@dataclass(frozen=True)
class MixedFit:
    """Fixed-effect ``coefficients`` and standard ``errors``, and the ``covariance`` per ordered pair of random effects.

    ``log_likelihood`` is the REML log-likelihood, which is undefined if the fixed effects are linearly dependent.
    Calling ``variance_errors`` runs one more pass over the entities.
    """

    coefficients: dict[str, float]
    errors: dict[str, float]
    covariance: dict[tuple[str, str], float]
    residual_variance: float
    converged: bool
    observations: int
    entities: int
    log_likelihood: float | None
    variance_errors: Callable[[], VarianceErrors]


class _Design(NamedTuple):
    """Transforms from a block to well-conditioned fixed-effect columns (then the target) and random-effect columns."""

    fixed: np.ndarray
    random: np.ndarray
    rows: int
    entities: int

    @property
    def freedom(self) -> int:
        return self.rows - (self.fixed.shape[1] - 1)

    def log_likelihood(self, deviance: float) -> float | None:
        """Convert a deviance to a log-likelihood, restoring the constant and undoing the fixed-effects transform."""
        transform = self.fixed[:-1, :-1]
        if transform.shape[1] < len(transform):
            return None
        return float(
            np.linalg.slogdet(transform).logabsdet
            - (deviance + self.freedom * np.log(2 * np.pi * np.e)) / 2
        )

    def root(self, stack: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """Return the Cholesky factor of each entity's covariance, relative to the residual variance."""
        loadings = stack @ self.random @ factor
        return np.linalg.cholesky(np.eye(stack.shape[1]) + loadings @ loadings.mT)

    def whiten(
        self, stack: np.ndarray, factor: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the fixed- and random-effect columns whitened within each entity, and the summed log determinants."""
        random = stack @ self.random
        cholesky = self.root(stack, factor)
        whitening = np.linalg.inv(cholesky)
        return (
            whitening @ stack @ self.fixed,
            whitening @ random,
            2 * np.log(np.linalg.diagonal(cholesky)).sum(),
        )


class _ProfiledFit(NamedTuple):
    """A covariance factor and its corresponding generalised least-squares fit."""

    deviance: float
    factor: np.ndarray
    to_residual: np.ndarray
    gram_root: np.ndarray
    variance: float


def fit_mixed_effects(
    panel: DataFrame,
    entity_col: str,
    target_col: str,
    fixed: Sequence[str],
    random: Sequence[str],
    max_steps: int = 30,
    tolerance: float = 1e-3,
    max_spread: float = 300.0,
) -> MixedFit:
    """Fit the model on rows that have a target. ``fixed`` must start with a column of ones and include ``random``.

    The fit converges when a step changes the deviance by less than ``tolerance``. With few entities, the random
    effects can absorb all variation and the likelihood has no maximum, so fitting also stops before their standard
    deviation exceeds ``max_spread`` times the residual's. If the fit does not converge, the reason is logged.
    """
    blocks = EntityBlocks(
        panel.dropna(subset=[target_col]), entity_col, [*fixed, target_col]
    )
    random_indices = [fixed.index(term) for term in random]
    design = _build_design(blocks, random_indices)
    identity = np.eye(design.random.shape[1])
    pooled, point = _evaluate_deviance(blocks, design, [0 * identity, identity])

    converged = False
    stop_reason = f"max_steps={max_steps}"
    for _ in range(max_steps):
        best = min(
            _evaluate_deviance(blocks, design, _newton_steps(blocks, design, point)),
            key=lambda trial: trial.deviance,
        )
        if np.linalg.norm(best.factor, 2) > max_spread:
            stop_reason = f"max_spread={max_spread}"
            break
        improvement = point.deviance - best.deviance
        point = best if improvement > 0 else point
        if improvement < tolerance:
            converged = bool(abs(improvement) < tolerance)
            stop_reason = "a point from which no step led on"
            break
    if not converged:
        log.warning(
            "The mixed model of %s did not converge: it stopped at %s",
            target_col,
            stop_reason,
        )
    if pooled.deviance <= point.deviance:
        point = pooled

    coefficients = -(design.fixed @ point.to_residual)[:-1]
    unscaled_errors = np.linalg.norm(
        np.linalg.solve(point.gram_root, design.fixed[:-1, :-1].T), axis=0
    )
    loadings = design.random[random_indices] @ point.factor
    covariance = point.variance * loadings @ loadings.T
    return MixedFit(
        dict(zip(fixed, coefficients.tolist(), strict=True)),
        dict(
            zip(
                fixed, (np.sqrt(point.variance) * unscaled_errors).tolist(), strict=True
            )
        ),
        {
            (random[i], random[j]): float(value)
            for (i, j), value in np.ndenumerate(covariance)
        },
        float(point.variance),
        converged,
        design.rows,
        design.entities,
        design.log_likelihood(point.deviance),
        partial(
            _variance_errors,
            blocks,
            design,
            point,
            random,
            design.random[random_indices],
        ),
    )


def _build_design(blocks: EntityBlocks, random: list[int]) -> _Design:
    """Centre and decorrelate the columns, dropping zero-variance directions."""
    raw_gram, n_entities = blocks.aggregate(lambda stack: [_gram(stack), len(stack)])
    n_rows = raw_gram[0, 0]
    centring = np.eye(blocks.width)
    centring[0, 1:] = -raw_gram[0, 1:] / max(n_rows, 1)
    (centred_gram,) = blocks.aggregate(lambda stack: [_gram(stack @ centring)])

    def build_decorrelation(gram: np.ndarray) -> np.ndarray:
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        is_nonzero = eigenvalues > RANK_TOLERANCE**2 * eigenvalues.max()
        return eigenvectors[:, is_nonzero] * np.sqrt(n_rows / eigenvalues[is_nonzero])

    fixed_transform = centring[:, :-1] @ build_decorrelation(centred_gram[:-1, :-1])
    if n_rows <= fixed_transform.shape[1] or not centred_gram[-1, -1] > 0:
        raise ValueError(
            "A mixed model needs a target that varies, and more rows than independent fixed terms."
        )
    selection = np.eye(blocks.width)[:, random]
    return _Design(
        np.column_stack([fixed_transform, centring[:, -1]]),
        selection @ build_decorrelation(selection.T @ raw_gram @ selection),
        int(n_rows),
        int(n_entities),
    )


def _evaluate_deviance(
    blocks: EntityBlocks, design: _Design, factors: list[np.ndarray]
) -> list[_ProfiledFit]:
    """Evaluate the REML deviance at each factor, with the fixed effects and residual variance profiled out."""

    def compute_stats(stack: np.ndarray) -> Statistics:
        whitened = [design.whiten(stack, factor) for factor in factors]
        return [_gram(columns) for columns, _, _ in whitened], [
            log_det for _, _, log_det in whitened
        ]

    points = []
    for factor, gram, log_det in zip(
        factors, *blocks.aggregate(compute_stats), strict=True
    ):
        cholesky = np.linalg.cholesky(gram[:-1, :-1])
        to_residual = np.append(-np.linalg.solve(gram[:-1, :-1], gram[:-1, -1]), 1)
        variance = (
            max(to_residual @ gram @ to_residual, np.finfo(float).eps * gram[-1, -1])
            / design.freedom
        )
        deviance = (
            log_det
            + 2 * np.log(np.diag(cholesky)).sum()
            + design.freedom * np.log(variance)
        )
        points.append(_ProfiledFit(deviance, factor, to_residual, cholesky, variance))
    return points


def _newton_steps(
    blocks: EntityBlocks, design: _Design, point: _ProfiledFit
) -> list[np.ndarray]:
    """Return candidate factors, using absolute Hessian eigenvalues so that every step is in a descent direction."""
    n_random = len(point.factor)
    gradient, hessian, information = _derivatives(blocks, design, point)

    # Apply the chain rule to convert derivatives from the covariance to its factor.
    half_jacobian = np.einsum("ac,bk->abck", np.eye(n_random), point.factor)
    jacobian = (half_jacobian + half_jacobian.swapaxes(0, 1)).reshape(
        n_random**2, n_random**2
    )
    factor_gradient = jacobian.T @ gradient.ravel()
    factor_hessian = jacobian.T @ hessian @ jacobian + 2 * np.kron(
        gradient, np.eye(n_random)
    )

    # Precondition so that damping is relative to how well the data determine each random effect.
    scaling = np.kron(
        np.linalg.inv(np.linalg.cholesky(information)).T, np.eye(n_random)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(scaling.T @ factor_hessian @ scaling)
    eigenvectors = scaling @ eigenvectors
    steps = [
        (
            eigenvectors
            @ (eigenvectors.T @ factor_gradient / (np.abs(eigenvalues) + damping))
        ).reshape(n_random, n_random)
        for damping in DAMPINGS
    ]
    return [point.factor - length * step for step in steps for length in STEP_LENGTHS]


def _derivatives(
    blocks: EntityBlocks, design: _Design, point: _ProfiledFit
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the deviance gradient and Hessian w.r.t. the relative covariance, and the random-effects information."""
    n_random = len(point.factor)
    width = len(point.to_residual)
    normaliser = _normalising_transform(point)

    def compute_stats(stack: np.ndarray) -> Statistics:
        fixed, random, _ = design.whiten(stack, point.factor)
        information = random.mT @ random
        scores = random.mT @ fixed @ normaliser
        score_products = scores @ scores.mT
        return [
            information.sum(axis=0),
            score_products.sum(axis=0),
            np.tensordot(information, 2 * score_products - information, axes=(0, 0)),
            np.tensordot(scores, scores, axes=(0, 0)),
        ]

    information, score_products, within_entity_hessian, coupling = blocks.aggregate(
        compute_stats
    )
    # Entities are coupled through the shared fixed effects and residual variance.
    coupling[:, -1, :, -1] /= np.sqrt(design.freedom)
    coupling = coupling.swapaxes(1, 2).reshape(n_random**2, width**2)
    hessian = (
        within_entity_hessian.swapaxes(1, 2).reshape(n_random**2, n_random**2)
        - coupling @ coupling.T
    )
    return information - score_products, hessian, information


def _variance_errors(
    blocks: EntityBlocks,
    design: _Design,
    point: _ProfiledFit,
    random: Sequence[str],
    to_terms: np.ndarray,
) -> VarianceErrors:
    """Compute standard errors by inverting the information in the decorrelated basis and mapping to the named terms."""
    n_random = len(point.factor)
    basis = np.eye(n_random**2).reshape(n_random, n_random, n_random, n_random)[
        np.triu_indices(n_random)
    ]
    directions = np.maximum(basis, basis.mT)
    observed, expected = _variance_information(blocks, design, point, directions)

    jacobian = np.zeros((len(random) ** 2 + 1, len(directions) + 1))
    jacobian[:-1, :-1] = (
        (to_terms @ directions @ to_terms.T).reshape(len(directions), -1).T
    )
    jacobian[-1, -1] = 1
    *covariance_errors, residual_errors = zip(
        *(
            standard_errors(information, point.variance * jacobian)
            for information in (observed, expected)
        )
    )
    return VarianceErrors(
        dict(zip(product(random, repeat=2), covariance_errors)),
        residual_errors,
        is_positive_definite(observed),
    )


def _variance_information(
    blocks: EntityBlocks, design: _Design, point: _ProfiledFit, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed and expected REML information (Harville, 1977), in units of the residual variance.

    The parameters perturb the random-effects covariance along ``directions``; the last perturbs the residual variance.
    """
    normaliser = _normalising_transform(point)

    def compute_batch_stats(stack: np.ndarray) -> Statistics:
        whitening = np.linalg.inv(design.root(stack, point.factor))
        random = whitening @ stack @ design.random
        columns = whitening @ stack @ design.fixed @ normaliser
        # Use the intercept column to mask out padding rows.
        residual_derivative = (whitening * stack[:, None, :, 0]) @ whitening.mT
        cov_derivatives = np.concatenate(
            [random @ directions[:, None] @ random.mT, residual_derivative[None]]
        )
        transformed = cov_derivatives @ columns
        products = (
            np.tensordot(part, part, 2 * [(1, 2, 3)])
            for part in (cov_derivatives, transformed[..., :-1], transformed[..., -1:])
        )
        return [*products, np.tensordot(transformed, columns, [(1, 2), (0, 1)])]

    def compute_stats(stack: np.ndarray) -> Statistics:
        return reduce(
            add,
            map(
                compute_batch_stats,
                np.array_split(stack, len(stack) // ENTITY_BATCH_SIZE + 1),
            ),
        )

    trace_term, fixed_term, residual_term, coupling = blocks.aggregate(compute_stats)
    # Entities are coupled through the shared fixed effects.
    fixed_coupling = coupling[:, :-1, :-1].reshape(len(coupling), -1)
    residual_coupling = coupling[:, :-1, -1]
    expected = (trace_term - 2 * fixed_term + fixed_coupling @ fixed_coupling.T) / 2
    return residual_term - residual_coupling @ residual_coupling.T - expected, expected


def _normalising_transform(point: _ProfiledFit) -> np.ndarray:
    """Return the transform from whitened columns to orthonormal fixed-effect columns and the standardised residual."""
    normaliser = np.zeros((len(point.to_residual), len(point.to_residual)))
    normaliser[:-1, :-1] = np.linalg.inv(point.gram_root).T
    normaliser[:, -1] = point.to_residual / np.sqrt(point.variance)
    return normaliser


def _gram(stack: np.ndarray) -> np.ndarray:
    rows = stack.reshape(-1, stack.shape[-1])
    return rows.T @ rows
