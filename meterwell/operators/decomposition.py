"""Additive decomposition of evenly spaced series into ``trend``, ``seasonal`` and ``residual``."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwell.operators.series import Series, transform_per_series


def decompose_classical(df: DataFrame, series: Series, period: int = 12) -> DataFrame:
    """Decompose each series using a centred moving average trend and fixed seasonal effects that sum to 0.

    The trend is null for half a period at either end. Series shorter than two periods are dropped.
    """
    half_period = period // 2
    value = F.col(series.value)
    endpoint_sum = F.lag(value, half_period).over(series.in_order) + F.lead(
        value, half_period
    ).over(series.in_order)
    frame_sum = F.sum(value).over(
        series.in_order.rowsBetween(-half_period, half_period)
    )
    # An even period has no centre row, so the window frame is one row longer and its endpoints get half weight.
    trend = (frame_sum - endpoint_sum * (0.5 if period % 2 == 0 else 0.0)) / period

    season_mean = F.avg(value - F.col("trend")).over(
        Window.partitionBy(*series.keys, F.col("_step") % period)
    )
    grand_mean = F.avg(F.when(F.col("_step") < period, F.col("_season_mean"))).over(
        series.whole
    )
    decomposed_df = (
        df.withColumns(
            {
                "_step": series.step(),
                "_length": F.count("*").over(series.whole),
                "trend": trend,
            }
        )
        .where(F.col("_length") >= 2 * period)
        .withColumn("_season_mean", season_mean)
        .withColumn("seasonal", F.col("_season_mean") - grand_mean)
    )
    return _with_residual(
        decomposed_df.drop("_step", "_length", "_season_mean"), series
    )


@dataclass(frozen=True)
class StlConfig:
    """Settings for STL decomposition (Cleveland et al., 1990); the defaults suit monthly data."""

    period: int = 12
    seasonal_span: int = 7
    trend_span: int = 23
    low_pass_span: int = 13
    passes: int = 5


MONTHLY_STL = StlConfig()


def decompose_stl(
    df: DataFrame, series: Series, settings: StlConfig = MONTHLY_STL
) -> DataFrame:
    """Decompose each series with STL, using locally linear LOESS without robustness weights.

    Only trailing nulls are allowed. Those rows get null components, as do series shorter than two periods.
    """

    def decompose(pdf: pd.DataFrame) -> dict:
        values = pdf[series.value].dropna().to_numpy(dtype=float)
        components = np.full((2, len(pdf)), np.nan)
        if len(values) >= 2 * settings.period:
            components[:, : len(values)] = _stl_decompose(values, settings)
        return {"trend": components[0], "seasonal": components[1]}

    return _with_residual(
        transform_per_series(df, series, decompose, "trend double, seasonal double"),
        series,
    )


def _with_residual(df: DataFrame, series: Series) -> DataFrame:
    return df.withColumn(
        "residual", F.col(series.value) - F.col("trend") - F.col("seasonal")
    )


def _stl_decompose(
    values: np.ndarray, settings: StlConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(trend, seasonal)``. Without robustness weights each smoother is a fixed matrix, so it is built once."""
    n, period = len(values), settings.period
    cycle_lengths = {len(values[season::period]) for season in range(period)}
    cycle_smoothers = {
        length: _loess_matrix(length, settings.seasonal_span, overhang=1)
        for length in cycle_lengths
    }
    low_pass_smoother = _loess_matrix(n, settings.low_pass_span)
    trend_smoother = _loess_matrix(n, settings.trend_span)

    trend = seasonal = np.zeros(n)
    for _ in range(settings.passes):
        cycles = np.empty(n + 2 * period)
        for season in range(period):
            detrended = (values - trend)[season::period]
            cycles[season::period] = cycle_smoothers[len(detrended)] @ detrended
        moving_average = cycles
        for window_size in (period, period, 3):
            moving_average = np.convolve(
                moving_average, np.ones(window_size) / window_size, mode="valid"
            )
        seasonal = cycles[period:-period] - low_pass_smoother @ moving_average
        trend = trend_smoother @ (values - seasonal)
    return trend, seasonal


def _loess_matrix(n: int, span: int, overhang: int = 0) -> np.ndarray:
    """Build the linear LOESS smoother matrix for ``n`` points, extrapolating ``overhang`` points beyond each end."""
    offset = np.arange(n) - np.arange(-overhang, n + overhang)[:, None]
    bandwidth = (
        np.sort(np.abs(offset), axis=1)[:, [min(span, n) - 1]] + max(span - n, 0) // 2
    )
    weight = np.clip(1 - np.abs(offset / bandwidth) ** 3, 0, None) ** 3
    weight /= weight.sum(axis=1, keepdims=True)
    offset_mean = (weight * offset).sum(axis=1, keepdims=True)
    offset_var = (weight * (offset - offset_mean) ** 2).sum(axis=1, keepdims=True)
    slope_correction = np.divide(
        offset_mean, offset_var, out=np.zeros_like(offset_mean), where=offset_var > 0
    )
    return weight * (1 - slope_correction * (offset - offset_mean))
