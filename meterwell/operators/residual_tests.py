"""Residual diagnostics for the models in :mod:`meterwell.operators.regression`, for groups of any size."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.operators.joins import join_null_safe, join_summary
from meterwell.operators.ordering import last_non_null_before, with_running_aggregates
from meterwell.operators.regression import fit_category_lines
from meterwell.scratch import checkpoint

# Minimum sample size for the skewness z-score.
MIN_OMNIBUS_ROWS = 8


def ols_residual_tests(
    df: DataFrame, keys: Sequence[str], y: str, x: str, category: str, order: str
) -> DataFrame:
    """Test the OLS assumptions, returning one row per group that ``ols_with_category`` can fit.

    ``durbin_watson`` is near 2 if consecutive residuals, sorted by ``order``, are uncorrelated. ``skewness`` and
    ``kurtosis`` are 0 and 3 for normal residuals; ``omnibus`` and ``jarque_bera`` test for normality. A large
    ``condition_number`` indicates nearly collinear or badly scaled regressors. For a perfect fit, all statistics
    except ``condition_number`` and ``n`` are null. ``df`` is read twice.
    """
    keys = list(keys)
    category_fits = checkpoint(fit_category_lines(df, keys, y, x, category))
    line_params = category_fits.select(
        *keys, category, "mean_x", "mean_y", "slope", "variance"
    )
    observations = df.select(*keys, order, y, x, category).dropna(
        subset=[y, x, category]
    )
    residual = (
        F.col(y) - F.col("mean_y") - F.col("slope") * (F.col(x) - F.col("mean_x"))
    )
    residuals = checkpoint(
        join_summary(
            observations, line_params, [*keys, category], spread_by=order
        ).select(
            *keys, order, F.when(F.col("variance") > 0, residual).alias("residual")
        )
    )

    residual, n, skewness, kurtosis = map(
        F.col, ("residual", "n", "skewness", "kurtosis")
    )
    diagnostics = (
        with_running_aggregates(
            residuals, keys, [order], {"previous": last_non_null_before("residual")}
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.try_divide(
                F.sum((residual - F.col("previous")) ** 2), F.sum(residual**2)
            ).alias("durbin_watson"),
            F.skewness(residual).alias("skewness"),
            (F.kurtosis(residual) + 3).alias("kurtosis"),
        )
    )
    omnibus_n = F.when(n >= MIN_OMNIBUS_ROWS, n.cast("double"))
    statistics = {
        "omnibus": _skewness_score(skewness, omnibus_n) ** 2
        + _kurtosis_score(kurtosis, omnibus_n) ** 2,
        "jarque_bera": n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4),
    }
    # Both statistics are chi-square with two degrees of freedom, so the survival function is exp(-x / 2).
    for name, statistic in statistics.items():
        diagnostics = diagnostics.withColumn(name, statistic).withColumn(
            f"{name}_p_value", F.exp(-F.col(name) / 2)
        )
    return join_null_safe(
        diagnostics, _condition_numbers(category_fits, keys, category), keys
    )


def _skewness_score(skewness: Column, n: Column) -> Column:
    """Transform sample skewness to a z-score under normality, following D'Agostino (1970)."""
    standardised = skewness * F.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    kurtosis_of_skewness = (
        3
        * (n**2 + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = F.sqrt(2 * (kurtosis_of_skewness - 1)) - 1
    return F.try_divide(
        F.asinh(standardised * F.sqrt((w_squared - 1) / 2)), F.sqrt(F.ln(w_squared) / 2)
    )


def _kurtosis_score(kurtosis: Column, n: Column) -> Column:
    """Transform sample kurtosis to a z-score under normality, following Anscombe and Glynn (1983)."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standardised = (kurtosis - 3 * (n - 1) / (n + 1)) / F.sqrt(variance)
    skewness_of_kurtosis = (
        6
        * (n**2 - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * F.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / skewness_of_kurtosis * (
        2 / skewness_of_kurtosis + F.sqrt(1 + 4 / skewness_of_kurtosis**2)
    )
    ratio = F.try_divide(1 - 2 / dof, 1 + standardised * F.sqrt(2 / (dof - 4)))
    return (1 - 2 / (9 * dof) - F.cbrt(ratio)) / F.sqrt(2 / (9 * dof))


def _condition_numbers(
    category_fits: DataFrame, keys: list[str], category: str
) -> DataFrame:
    """Compute each group's condition number from a reduced design matrix with the same extreme singular values.

    Categories with the same row count form a tier, whose dummy variables reduce to two columns under rotation. A
    group of ``n`` rows has fewer than ``sqrt(2 * n)`` tiers, regardless of the number of categories.
    """

    @F.arrow_udf("double")
    def condition_number(tiers: pa.Array, pooled_sxx: pa.Array) -> pa.Array:
        return pa.array(
            map(_condition_number, tiers.to_pylist(), pooled_sxx.to_pylist()),
            pa.float64(),
        )

    has_indicator = F.col(category) != F.col("base")[category]
    tiers = category_fits.groupBy(
        *keys, has_indicator.alias("has_indicator"), "rows"
    ).agg(
        F.count("*").alias("values"),
        F.avg("mean_x").alias("mean_x"),
        F.stddev_pop("mean_x").alias("deviation_x"),
        F.sum("sxx").alias("sxx"),
    )
    tier = F.struct("has_indicator", "rows", "values", "mean_x", "deviation_x")
    return tiers.groupBy(*keys).agg(
        condition_number(F.collect_list(tier), F.sum("sxx")).alias("condition_number")
    )


def _condition_number(tiers: list[dict], within_cells: float) -> float:
    """Build one group's reduced design matrix and return its condition number.

    Each row holds entries for the constant, ``x`` and an indicator column specific to that row.
    """
    rows = [(0, math.sqrt(within_cells), 0)]
    for tier in tiers:
        weight = math.sqrt(tier["rows"] * tier["values"])
        indicator = math.sqrt(tier["rows"]) * tier["has_indicator"]
        rows.append((weight, weight * tier["mean_x"], indicator))
        if tier["values"] > 1:
            rows.append((0, weight * tier["deviation_x"], indicator))
    shared_cols = np.array(rows)[:, :2]
    indicator = np.array(rows)[:, 2]
    return np.linalg.cond(
        np.column_stack([shared_cols, np.diag(indicator)[:, indicator > 0]])
    )
