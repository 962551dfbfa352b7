"""Panel regression with entity random effects (Swamy and Arora, 1972).

Spark makes one pass over the entities for the variance components, one for the coefficients and, on demand,
one for the standard errors. Each task reduces its rows to the R factor of their QR factorisation, and R factors
are merged the same way, so the driver only receives matrices sized by the number of terms. Unlike summing
cross-products, this is numerically stable for nearly collinear features, which regional totals tend to be.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from meterwell.models.blocks import RANK_TOLERANCE, EntityBlocks, Statistics

# Variation below this fraction of the target's sum of squares is treated as rounding error.
RELATIVE_VARIANCE_TOLERANCE = 1e-24


class VarianceComponents(NamedTuple):
    """Variance estimates. ``degenerate`` is true if a variance was set to 0 for lack of degrees of freedom."""

    observations: int
    entities: int
    residual: float
    entity: float
    entity_share: float | None
    degenerate: bool


@dataclass(frozen=True)
class RandomEffectsFit:
    """A fitted random effects model. Retains its training blocks so standard errors can be computed lazily."""

    variances: VarianceComponents
    coefficients: dict[str, float]
    inverse_gram: np.ndarray
    rank: int
    blocks: EntityBlocks

    def robust_errors(self) -> dict[str, float]:
        """Return White's standard errors of the coefficients, unclustered and without small-sample correction."""
        return dict(
            zip(
                self.coefficients,
                np.linalg.norm(self._covariance_root, axis=0).tolist(),
                strict=True,
            )
        )

    def f_statistic(self) -> float | None:
        """Return the Wald statistic for all slopes being 0, using White's covariance, divided by the number of slopes.

        Return None if there are no slopes, the design or covariance is rank-deficient, or no degrees of freedom remain.
        """
        _, *slopes = self.coefficients.values()
        if (
            not slopes
            or self.rank <= len(slopes)
            or self.variances.observations <= self.rank
        ):
            return None
        standardised, _, rank, _ = np.linalg.lstsq(
            self._covariance_root[:, 1:].T, slopes
        )
        return (
            float(standardised @ standardised) / len(slopes)
            if rank == len(slopes)
            else None
        )

    @cached_property
    def _covariance_root(self) -> np.ndarray:
        """An upper triangular matrix ``r`` such that ``r.T @ r`` is White's covariance of the coefficients."""
        variances = self.variances
        inverse_gram = self.inverse_gram
        coefficients = list(self.coefficients.values())

        def compute_influence_factor(block: np.ndarray) -> Statistics:
            demeaned = _quasi_demean(block, variances)
            design = demeaned[..., :-1]
            target = demeaned[..., -1]
            return [
                _qr_r_factor(
                    design @ inverse_gram * (target - design @ coefficients)[..., None]
                )
            ]

        return self.blocks.aggregate(compute_influence_factor, _merge_r_factors)[0]

    def fitted_r_squared(self) -> float | None:
        """Return the R-squared of the quasi-demeaned regression, which is the quantity the fit maximises."""
        variances = self.variances
        residual_weights = [*self.coefficients.values(), -1]

        def compute_r_factor(block: np.ndarray) -> Statistics:
            demeaned = _quasi_demean(block, variances)
            return [
                _qr_r_factor(
                    np.stack(
                        [block[..., 0], demeaned @ residual_weights, demeaned[..., -1]],
                        axis=-1,
                    )
                )
            ]

        (r_factor,) = self.blocks.aggregate(compute_r_factor, _merge_r_factors)
        return _r_squared(r_factor, r_factor[:, 1], r_factor[:, -1])

    def r_squared(self) -> dict[str, float | None]:
        """Return the ``within``, ``between`` and ``overall`` R-squared."""

        def compute_r_factors(block: np.ndarray) -> Statistics:
            row_mask, _, means = _entity_means(block)
            return [
                _qr_r_factor(block - row_mask * means),
                _qr_r_factor(means),
                _qr_r_factor(block),
            ]

        factors = self.blocks.aggregate(compute_r_factors, _merge_r_factors)
        weights = [*self.coefficients.values(), -1]
        scores = (
            _r_squared(r_factor, r_factor @ weights, factors[-1][:, -1])
            for r_factor in factors
        )
        return dict(zip(("within", "between", "overall"), scores, strict=True))


def fit_random_effects(
    panel_df: DataFrame, entity: str, target: str, terms: Sequence[str]
) -> RandomEffectsFit:
    """Fit a random effects model, skipping rows with a missing target. The first term must be a column of ones.

    A rank-deficient design matrix yields the minimum-norm solution.
    """
    blocks = EntityBlocks(panel_df.dropna(subset=[target]), entity, [*terms, target])
    variances = _estimate_variance_components(blocks)
    (r_factor,) = blocks.aggregate(
        lambda block: [_qr_r_factor(_quasi_demean(block, variances))], _merge_r_factors
    )
    solution = _solve_least_squares(r_factor)
    coefficients = dict(zip(terms, solution.coefficients.tolist(), strict=True))
    return RandomEffectsFit(
        variances, coefficients, solution.inverse_gram, solution.rank, blocks
    )


def _r_squared(
    r_factor: np.ndarray, residual: np.ndarray, target: np.ndarray
) -> float | None:
    """Return the last column's centred R-squared, or None if its variation is negligible relative to raw ``target``."""
    total_ss = _solve_least_squares(r_factor[:, [0, -1]]).unexplained
    return (
        1 - float(residual @ residual) / total_ss
        if total_ss > RELATIVE_VARIANCE_TOLERANCE * (target @ target)
        else None
    )


def _entity_means(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row mask (the intercept column, 0 for padding) and each entity's row count and column means."""
    row_mask = block[..., :1]
    sizes = row_mask.sum(axis=1, keepdims=True)
    return row_mask, sizes, block.sum(axis=1, keepdims=True) / sizes


def _quasi_demean(block: np.ndarray, variances: VarianceComponents) -> np.ndarray:
    """Subtract the fraction of each entity's means that decorrelates its errors."""
    row_mask, sizes, means = _entity_means(block)
    variance_ratio = (
        variances.entity / variances.residual if variances.residual else 0.0
    )
    return block - row_mask * means * (1 - (sizes * variance_ratio + 1) ** -0.5)


def _estimate_variance_components(blocks: EntityBlocks) -> VarianceComponents:
    def compute_statistics(block: np.ndarray) -> Statistics:
        row_mask, sizes, means = _entity_means(block)
        counts = np.array([sizes.sum(), len(block), (1 / sizes).sum()])
        return [counts, _qr_r_factor(block - row_mask * means), _qr_r_factor(means)]

    def merge_statistics(left: Statistics, right: Statistics) -> Statistics:
        return [left[0] + right[0], *_merge_r_factors(left[1:], right[1:])]

    counts, within_r_factor, between_r_factor = blocks.aggregate(
        compute_statistics, merge_statistics
    )
    num_obs, num_entities, inverse_size_sum = counts.tolist()
    within = _solve_least_squares(within_r_factor)
    between = _solve_least_squares(between_r_factor)
    within_dof = num_obs - num_entities - within.rank
    between_dof = num_entities - between.rank

    residual_var = within.unexplained / within_dof if within_dof > 0 else 0.0
    entity_var = 0.0
    if between_dof > 0:
        entity_var = max(
            0.0,
            between.unexplained / between_dof
            - residual_var * inverse_size_sum / num_entities,
        )
    entity_share = (
        entity_var / (entity_var + residual_var) if entity_var + residual_var else None
    )
    is_degenerate = min(within_dof, between_dof) <= 0
    return VarianceComponents(
        int(num_obs),
        int(num_entities),
        residual_var,
        entity_var,
        entity_share,
        is_degenerate,
    )


class _LeastSquaresSolution(NamedTuple):
    coefficients: np.ndarray
    inverse_gram: np.ndarray
    unexplained: float
    rank: int


def _solve_least_squares(r_factor: np.ndarray) -> _LeastSquaresSolution:
    """Regress the last column on the other columns by least squares."""
    design, target = r_factor[:, :-1], r_factor[:, -1]
    coefficients, _, rank, _ = np.linalg.lstsq(design, target, rcond=RANK_TOLERANCE)
    inverse = np.linalg.pinv(design, rtol=RANK_TOLERANCE)
    return _LeastSquaresSolution(
        coefficients,
        inverse @ inverse.T,
        float(((target - design @ coefficients) ** 2).sum()),
        int(rank),
    )


def _qr_r_factor(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows.reshape(-1, rows.shape[-1]), mode="r")


def _merge_r_factors(left: Statistics, right: Statistics) -> Statistics:
    return [_qr_r_factor(np.vstack(pair)) for pair in zip(left, right, strict=True)]
