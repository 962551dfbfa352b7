"""Select the differencing orders of each series using the tests from Hyndman and Khandakar (2008).

Seasonal differencing is selected first, since a seasonal unit root also makes a series look non-stationary in level.
Null values are skipped, and the remaining values must be consecutive.
"""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.numeric import finite_or_null
from meterwell.operators.series import Series, difference, summarise_per_series
from meterwell.operators.unit_root import PERFECT_FIT

# Kwiatkowski, Phillips, Schmidt and Shin (1992): critical values for level stationarity, keyed by p-value.
KPSS_CRITICAL_VALUES = {0.1: 0.347, 0.05: 0.463, 0.025: 0.574, 0.01: 0.739}

# A series that stays this close to its mean is treated as constant up to rounding error.
CONSTANT_TOLERANCE = 1e-6

# Osborn, Chui, Smith and Birchenhall (1988): the 5% critical value for a period of twelve.
OCSB_CRITICAL_VALUE = -1.803


def kpss_test(df: DataFrame, series: Series) -> DataFrame:
    """Run the KPSS test, returning ``n``, ``lags``, ``long_run_variance``, ``statistic`` and ``p_value`` per series.

    Under stationarity, the cumulative deviations from the mean are small relative to the long-run variance, which is
    estimated with Newey-West weights. The p-value is interpolated from the critical value table and clamped
    to its range. Constant or non-finite series get a null statistic and p-value.
    """
    n = F.col("n")
    lags = F.col("lags")
    deviations = F.col("_deviations")
    summary_df = (
        df.dropna(subset=[series.value])
        .withColumn(
            "_deviation", F.col(series.value) - F.avg(series.value).over(series.whole)
        )
        .withColumn("_total", F.sum("_deviation").over(series.so_far))
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("n"),
            F.sort_array(F.collect_list(F.struct(series.time, "_deviation")))[
                "_deviation"
            ].alias("_deviations"),
            F.when(
                F.max(F.abs("_deviation")) > CONSTANT_TOLERANCE,
                F.sum(F.col("_total") ** 2),
            ).alias("_drift"),
        )
        .withColumn("lags", F.floor(4 * (n / 100) ** 0.25).cast("int"))
    )

    def weighted_autocovariance(lag: Column) -> Column:
        products = F.transform(
            deviations,
            lambda deviation, i: F.zeroifnull(deviation * F.get(deviations, i + lag)),
        )
        return (
            F.when(lag == 0, 1).otherwise(2 * (1 - lag / (lags + 1)))
            * _array_sum(products)
            / n
        )

    variance = _array_sum(
        F.transform(F.sequence(F.lit(0), lags), weighted_autocovariance)
    )
    return (
        summary_df.withColumn("long_run_variance", variance)
        .withColumn(
            "statistic",
            finite_or_null(F.try_divide("_drift", n**2 * F.col("long_run_variance"))),
        )
        .select(
            *series.keys,
            n,
            lags,
            "long_run_variance",
            "statistic",
            _kpss_p_value().alias("p_value"),
        )
    )


def ocsb_test(
    df: DataFrame,
    series: Series,
    period: int = 12,
    max_lag: int = 3,
    critical_value: float = OCSB_CRITICAL_VALUE,
) -> DataFrame:
    """Run the OCSB test, returning ``observations``, ``used_lag``, ``statistic`` and ``seasonal_d`` per series.

    ``seasonal_d`` is 1 unless the statistic is low enough to reject a seasonal unit root. The lag is selected by
    AIC on a common sample. If all regressions for a series are degenerate, its lag and statistic are null and
    ``seasonal_d`` is 0. A non-default ``period`` requires a matching ``critical_value``.
    """
    results_df = summarise_per_series(
        df.dropna(subset=[series.value]).select(
            *series.keys, series.time, series.value
        ),
        series,
        lambda pdf: [
            _seasonal_unit_root_test(
                pdf[series.value].to_numpy(dtype=float), period, max_lag
            )
        ],
        "observations int, used_lag int, statistic double",
    )
    return results_df.withColumn(
        "seasonal_d", F.when(F.col("statistic") > critical_value, 1).otherwise(0)
    )


def choose_differencing(
    df: DataFrame,
    series: Series,
    period: int = 12,
    max_d: int = 3,
    significance: float = 0.05,
) -> DataFrame:
    """Return :func:`kpss_test` results for each series and differencing order ``d`` up to ``max_d``.

    The ``seasonal_d`` from :func:`ocsb_test` is applied first. ``chosen`` flags the smallest ``d`` for which
    stationarity is not rejected, falling back to the largest. ``df`` is read twice.
    """
    keys = list(series.keys)
    diff_columns = [f"_d{d}" for d in range(max_d + 1)]
    values_df = df.dropna(subset=[series.value]).select(
        *keys, series.time, series.value
    )
    diff_df = values_df.join(
        ocsb_test(values_df, series, period).select(*keys, "seasonal_d"), keys
    ).withColumn(
        diff_columns[0],
        F.when(F.col("seasonal_d") == 1, difference(series, period)).otherwise(
            F.col(series.value)
        ),
    )
    for previous_column, diff_column in pairwise(diff_columns):
        diff_df = diff_df.withColumn(
            diff_column, difference(series.of(previous_column))
        )
    diff_df = diff_df.select(
        *keys,
        series.time,
        "seasonal_d",
        F.posexplode(F.array(*diff_columns)).alias("d", "_value"),
    )

    d = F.col("d")
    is_rejected = F.col("statistic") > KPSS_CRITICAL_VALUES[significance]
    min_stationary_d = F.min(F.when(~is_rejected.eqNullSafe(True), d)).over(
        series.whole
    )
    results_df = kpss_test(
        diff_df, Series((*keys, "d", "seasonal_d"), series.time, "_value")
    )
    return results_df.withColumn(
        "chosen", d == F.coalesce(min_stationary_d, F.max(d).over(series.whole))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _kpss_p_value() -> Column:
    statistic = F.col("statistic")
    points = list(KPSS_CRITICAL_VALUES.items())
    p_value = F.when(statistic <= points[0][1], points[0][0])
    for (p_start, start), (p_end, end) in pairwise(points):
        p_value = p_value.when(
            statistic <= end,
            p_start + (p_end - p_start) * (statistic - start) / (end - start),
        )
    return p_value.when(statistic.isNotNull(), points[-1][0])


def _seasonal_unit_root_test(
    values: np.ndarray, period: int, max_lag: int
) -> tuple[int, int | None, float | None]:
    """Return the number of observations, the lag with the lowest AIC and its OCSB statistic."""
    indices = np.arange(period + 1 + max_lag, len(values))
    if not len(indices) or not np.isfinite(values).all():
        return len(indices), None, None

    def lag_diff(span: int, shift: int) -> np.ndarray:
        """Return ``span``-step differences lagged by ``shift``, one column per additional lag from 0 to ``max_lag``."""
        end_indices = indices[:, None] - shift - np.arange(max_lag + 1)
        return values[end_indices] - values[end_indices - span]

    double_diff = lag_diff(period, 0) - lag_diff(period, 1)
    seasonal_diff = lag_diff(period, 1)
    diff = lag_diff(1, period)
    target, candidates = double_diff[:, 0], []
    for lag in range(max_lag + 1):
        target_lags = double_diff[:, 1 : lag + 1]
        weights = np.append(1, -np.linalg.lstsq(target_lags, target)[0])
        design = np.column_stack(
            [
                target_lags,
                seasonal_diff[:, : lag + 1] @ weights,
                diff[:, : lag + 1] @ weights,
            ]
        )
        coefficients, residual_ss, _, _ = np.linalg.lstsq(
            design, target, rcond=math.sqrt(PERFECT_FIT)
        )
        if residual_ss.size and residual_ss[0] > PERFECT_FIT * (target @ target):
            residual_std = math.sqrt(residual_ss[0] / (len(indices) - lag - 2))
            statistic = coefficients[-1] / (
                residual_std * np.linalg.norm(np.linalg.pinv(design)[-1])
            )
            candidates.append(
                (len(indices) * math.log(residual_ss[0]) + 2 * lag, lag, statistic)
            )
    return len(indices), *min(candidates, default=(None, None, None))[1:]
