"""Seasonal outliers: values that are unusual for their series and time of year."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterwell.operators.series import Series, transform_per_series


@dataclass(frozen=True)
class TukeyFences:
    """Tukey's fences, ``reach`` interquartile ranges beyond the quartiles.

    A season's fences are averaged with those of the seasons just before it, ``smoothing`` in all.
    ``tolerance`` keeps floating-point noise from flagging a value that lies on a fence. The methods
    take columns or arrays alike.
    """

    lower_level: float = 0.25
    upper_level: float = 0.75
    reach: float = 1.5
    smoothing: int = 3
    tolerance: float = 1e-6

    def around(self, q1, q3):
        margin = self.reach * (q3 - q1)
        return q1 - margin, q3 + margin

    def is_outside(self, value, low, high):
        return (value < low - self.tolerance) | (value > high + self.tolerance)


DEFAULT_FENCES = TukeyFences()


def flag_outliers(
    df: DataFrame, series: Series, season: Column, fences: TukeyFences = DEFAULT_FENCES
) -> DataFrame:
    """Add ``q1``, ``q3``, ``fence_low``, ``fence_high`` and ``is_outlier`` to every row.

    ``season`` numbers the time of year, for instance the day of year. Smoothing does not wrap around.
    """
    same_season = Window.partitionBy(*series.keys, "_season")
    quartiles = F.percentile(
        series.value, [fences.lower_level, fences.upper_level]
    ).over(same_season)
    grouped = df.withColumn("_season", season).withColumns(
        {
            "_quartiles": quartiles,
            "_leads_season": F.col(series.time) == F.min(series.time).over(same_season),
        }
    )

    def smoothed(fence: Column) -> Column:
        recent_seasons = series.whole.orderBy("_season").rangeBetween(
            1 - fences.smoothing, 0
        )
        return F.avg(F.when(F.col("_leads_season"), fence)).over(recent_seasons)

    q1 = F.col("_quartiles")[0]
    q3 = F.col("_quartiles")[1]
    low, high = fences.around(q1, q3)
    return (
        grouped.withColumns(
            {
                "q1": q1,
                "q3": q3,
                "fence_low": smoothed(low),
                "fence_high": smoothed(high),
            }
        )
        .withColumn(
            "is_outlier",
            fences.is_outside(
                F.col(series.value), F.col("fence_low"), F.col("fence_high")
            ),
        )
        .drop("_season", "_quartiles", "_leads_season")
    )


def trim_outliers(
    df: DataFrame,
    series: Series,
    season: Column,
    *,
    refill_each_pass: bool,
    max_passes: int | None = None,
    fences: TukeyFences = DEFAULT_FENCES,
) -> DataFrame:
    """Remove outliers pass after pass, as :func:`flag_outliers` finds them, and interpolate over them.

    Adds ``cleaned``, ``trimmed``, ``passes`` (those that flagged something) and ``converged``. With
    ``refill_each_pass`` the interpolated values count in later passes and may be flagged for ever, so
    ``max_passes`` is needed. Without it, gaps are filled once, at the end, and the passes always stop.

    The rows of a series must be evenly spaced. Each series makes its own number of passes inside one
    task, so the whole loop costs a single shuffle rather than a job per pass.
    """
    if refill_each_pass and max_passes is None:
        raise ValueError(
            "Refilling after each pass may never converge; give max_passes."
        )
    trim = partial(
        _trim_series,
        value=series.value,
        refill=refill_each_pass,
        max_passes=max_passes,
        fences=fences,
    )
    added = "cleaned double, trimmed boolean, passes int, converged boolean"
    return transform_per_series(
        df.withColumn("_season", season), series, trim, added
    ).drop("_season")


def _trim_series(
    rows: pd.DataFrame,
    value: str,
    refill: bool,
    max_passes: int | None,
    fences: TukeyFences,
) -> dict:
    values = rows[value].to_numpy(dtype=float, copy=True)
    cells = (
        rows.groupby("_season").cumcount().to_numpy(),
        (rows["_season"] - rows["_season"].min()).to_numpy(),
    )
    trimmed = np.zeros(len(values), dtype=bool)
    passes = 0
    while (
        passes != max_passes
        and (flagged := _outside_fences(values, cells, fences)).any()
    ):
        passes += 1
        trimmed |= flagged
        values[flagged] = np.nan
        if refill:
            values = _interpolate_gaps(values)
    return {
        "cleaned": _interpolate_gaps(values),
        "trimmed": trimmed,
        "passes": passes,
        "converged": passes != max_passes,
    }


def _outside_fences(
    values: np.ndarray, cells: tuple[np.ndarray, np.ndarray], fences: TukeyFences
) -> np.ndarray:
    """Lay the values out with one column per season, so that one sort yields every season's quartiles."""
    cycle, season = cells
    grid = np.full((cycle.max() + 1, season.max() + 1), np.nan)
    grid[cycle, season] = values
    grid.sort(axis=0)
    counts = np.isfinite(grid).sum(axis=0)
    columns = np.arange(len(counts))

    def quantile(level: float) -> np.ndarray:
        rank = np.maximum(counts - 1, 0) * level
        below = grid[np.floor(rank).astype(int), columns]
        above = grid[np.ceil(rank).astype(int), columns]
        return below + (above - below) * (rank % 1)

    def trailing_sum(terms: np.ndarray) -> np.ndarray:
        return np.convolve(terms, np.ones(fences.smoothing))[: len(terms)]

    seasons_with_values = np.maximum(trailing_sum(counts > 0), 1)
    raw_fences = fences.around(
        quantile(fences.lower_level), quantile(fences.upper_level)
    )
    low, high = (
        trailing_sum(np.nan_to_num(fence)) / seasons_with_values for fence in raw_fences
    )
    return fences.is_outside(values, low[season], high[season])


def _interpolate_gaps(values: np.ndarray) -> np.ndarray:
    known = np.flatnonzero(np.isfinite(values))
    return (
        np.interp(np.arange(len(values)), known, values[known], left=np.nan)
        if len(known)
        else values
    )
