"""The augmented Dickey-Fuller test, with a constant and no trend, for every series in a table."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.distributions import normal_cdf
from meterwell.functions.numeric import sum_columns
from meterwell.operators.series import Series, summarise_per_series

# MacKinnon (1994): the p-value is the normal CDF of a polynomial in the test statistic. The first
# polynomial applies up to the switch point, the second above it; outside the range p is 0 or 1.
P_VALUE_LOWER = (2.1659, 1.4412, 0.038269)
P_VALUE_UPPER = (1.7339, 0.93202, -0.12745, -0.010368)
P_VALUE_SWITCH = -1.61
P_VALUE_RANGE = (-18.83, 2.74)

# MacKinnon (2010): critical values at 1, 5 and 10 percent, as polynomials in 1 / observations.
CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.040),
    "critical_10": (-2.56677, -1.5384, -2.809),
}

# A fit is treated as perfect if its residual sum of squares is at most this fraction of the sum of squared differences.
PERFECT_FIT = 1e-20


def adf_test(df: DataFrame, series: Series, min_length: int = 24) -> DataFrame:
    """Return one row per series with ``used_lag``, ``observations``, ``statistic``, ``p_value`` and critical values.

    The lag is selected by AIC, up to Schwert's bound. Null values are skipped. Series that are too short,
    or whose regressions are all degenerate, are omitted.
    """
    results = summarise_per_series(
        df.dropna(subset=[series.value]).select(
            *series.keys, series.time, series.value
        ),
        series,
        lambda pdf: (
            _dickey_fuller(pdf[series.value].to_numpy(dtype=float))
            if len(pdf) >= min_length
            else []
        ),
        "used_lag int, observations int, statistic double",
    )
    statistic = F.col("statistic")
    p_value = (
        F.when(statistic < P_VALUE_RANGE[0], 0.0)
        .when(
            statistic <= P_VALUE_SWITCH,
            normal_cdf(_evaluate_polynomial(P_VALUE_LOWER, statistic)),
        )
        .when(
            statistic <= P_VALUE_RANGE[1],
            normal_cdf(_evaluate_polynomial(P_VALUE_UPPER, statistic)),
        )
        .otherwise(1.0)
    )
    critical_values = {
        name: _evaluate_polynomial(coefs, 1 / F.col("observations"))
        for name, coefs in CRITICAL_VALUES.items()
    }
    return results.withColumns({"p_value": p_value, **critical_values})


def _evaluate_polynomial(coefficients: tuple[float, ...], x: Column) -> Column:
    return sum_columns(
        coefficient * x**power for power, coefficient in enumerate(coefficients)
    )


def _dickey_fuller(values: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``[(lag, observations, statistic)]`` for one series, or an empty list if it is degenerate.

    The regressions for successive lags are nested, so one QR factorisation gives the AIC for all of them.
    """
    if values.min() == values.max():
        return []
    values = (values - values.mean()) / values.std()
    max_lag = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)
    r_factor, n_obs = _qr_factorise(values, max_lag)
    residual_ss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1]
    aic_scores = [
        (n_obs * math.log(residual_ss[n_terms]) + 2 * n_terms, n_terms - 2)
        for n_terms in range(2, len(residual_ss))
        if residual_ss[n_terms] > PERFECT_FIT * residual_ss[0]
        and np.linalg.matrix_rank(
            r_factor[:n_terms, :n_terms], rtol=n_obs * np.finfo(float).eps
        )
        == n_terms
    ]
    if not aic_scores:
        return []

    _, lag = min(aic_scores)
    r_factor, n_obs = _qr_factorise(values, lag)
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(n_obs - lag - 2)
    return [
        (
            lag,
            n_obs,
            level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row)),
        )
    ]


def _qr_factorise(values: np.ndarray, lags: int) -> tuple[np.ndarray, int]:
    """Return the R factor and row count of the matrix [constant, lagged level, lagged differences, difference]."""
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    matrix = np.column_stack(
        [np.ones(len(diffs)), values[lags:-1], diffs[:, 1:], diffs[:, 0]]
    )
    return np.linalg.qr(matrix, mode="r"), len(matrix)
