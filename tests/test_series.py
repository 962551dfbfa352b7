"""Tests for time-series operators on synthetic series, and for reports without SQL against reference implementations."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from meterwell.operators.decomposition import decompose_classical, decompose_stl
from meterwell.operators.outliers import flag_outliers, trim_outliers
from meterwell.operators.series import (
    Series,
    forward_fill,
    extrapolate_linear,
    interpolate_linear,
)
from meterwell.operators.unit_root import adf_test
from meterwell.plans.flow.volumes import aggregate_daily_volume, parse_samples
from meterwell.sources.tables import SCHEMAS, create_literal_table
from tests.support import to_sorted_pandas, collect_sorted_rows

SERIES = Series(("key",), "day", "value")


@pytest.fixture
def series(spark):
    def make_series(**values_by_key):
        start = date(2020, 1, 1)
        rows = [
            (key, start + timedelta(i), x)
            for key, values in values_by_key.items()
            for i, x in enumerate(values)
        ]
        return create_literal_table(
            spark, rows[::-1], "key string, day date, value double"
        )

    return make_series


def in_order(df, column):
    return [row[2] for row in collect_sorted_rows(df.select("key", "day", column))]


def test_daily_volume_fills_gaps_and_ends_at_midnight(spark):
    raw_samples = [
        ("2009-12-31T23:59:59Z", 600),
        ("2020-12-28T00:00:00Z", 60),
        ("2020-12-28T23:59:00Z", 120),
        ("2020-12-30T12:00:00Z", math.nan),
        ("2020-12-31T00:00:00Z", 30),
        ("2020-12-31T00:01:00Z", 600),
        ("no time", 600),
    ]
    samples_df = parse_samples(
        create_literal_table(
            spark, [(1, *row, None) for row in raw_samples], SCHEMAS["flow_samples"]
        )
    )
    daily_volumes = [
        (day.day, count, volume)
        for _, day, count, volume in collect_sorted_rows(
            aggregate_daily_volume(samples_df)
        )
    ]
    assert daily_volumes == [(28, 2, 3), (29, 0, 0), (30, 0, 0), (31, 1, 0.5)]


def test_gap_filling(series):
    gaps_df = series(a=[None, 1, None, None, 4, None], b=[None])
    assert in_order(gaps_df, forward_fill(SERIES).alias("x")) == [
        None,
        1,
        1,
        1,
        4,
        4,
        None,
    ]
    assert in_order(gaps_df, interpolate_linear(SERIES).alias("x")) == [
        None,
        1,
        2,
        3,
        4,
        4,
        None,
    ]


def test_linear_extrapolation_starts_from_last_observation(series):
    shares_df = series(a=[0.50, 0.60, 0.64, None, None]).withColumn(
        "step", SERIES.step()
    )
    extrapolated = extrapolate_linear(
        SERIES, "step", F.regr_slope("value", "step").over(SERIES.whole)
    )
    assert in_order(shares_df, extrapolated.alias("x"))[3:] == pytest.approx(
        [0.71, 0.78]
    )


def test_outlier_fences_for_single_season(series):
    flagged_df = flag_outliers(series(a=[1, 2, 3, 10]), SERIES, F.lit(1))
    assert set(
        collect_sorted_rows(flagged_df, "q1", "q3", "fence_low", "fence_high")
    ) == {(1.75, 4.75, -2.75, 9.25)}
    assert in_order(flagged_df, "is_outlier") == [False, False, False, True]


def test_trimming_keeps_leading_nulls_and_forward_fills_trailing_gaps(series):
    input_df = series(
        a=[90, 1, 2, 3, 1, -70, 3, 2, 1, 2, 3, 80], flat=[5, 5], unknown=[None]
    )
    trimmed_df = trim_outliers(input_df, SERIES, F.lit(1), refill_each_pass=False)
    assert in_order(trimmed_df, "cleaned") == [
        None,
        1,
        2,
        3,
        1,
        2,
        3,
        2,
        1,
        2,
        3,
        3,
        5,
        5,
        None,
    ]
    outcomes = set(collect_sorted_rows(trimmed_df, "key", "passes", "converged"))
    assert outcomes == {("a", 1, True), ("flat", 0, True), ("unknown", 0, True)}


def test_refill_each_pass_requires_max_passes(series):
    with pytest.raises(ValueError, match="max_passes"):
        trim_outliers(series(a=[1]), SERIES, F.lit(1), refill_each_pass=True)


def reference_fences(days: list[date], values: np.ndarray) -> np.ndarray:
    """Return the smoothed lower and upper Tukey fences for each day."""
    seasons = [day.timetuple().tm_yday for day in days]
    values_by_season = {}
    for season, value in zip(seasons, values, strict=True):
        if not math.isnan(value):
            values_by_season.setdefault(season, []).append(value)
    quartiles = {
        season: np.quantile(group, [0.25, 0.75])
        for season, group in values_by_season.items()
    }
    fences = {
        season: np.array([q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)])
        for season, (q1, q3) in quartiles.items()
    }
    smoothed = {}
    for season in set(seasons):
        window = [
            fences[other] for other in range(season - 2, season + 1) if other in fences
        ]
        smoothed[season] = sum(window) / len(window) if window else [math.nan] * 2
    return np.array([smoothed[season] for season in seasons])


def reference_trim(
    days: list[date], raw_values: np.ndarray, refill: bool
) -> tuple[np.ndarray, np.ndarray, int]:
    def interpolate(values):
        return pd.Series(values).interpolate().to_numpy(copy=True)

    values, trimmed, passes = raw_values.copy(), np.zeros(len(raw_values), bool), 0
    while not (refill and passes == 20):
        low, high = reference_fences(days, values).T
        is_outlier = (values < low - 1e-6) | (values > high + 1e-6)
        if not is_outlier.any():
            break
        passes, trimmed, values = (
            passes + 1,
            trimmed | is_outlier,
            np.where(is_outlier, np.nan, values),
        )
        values = interpolate(values) if refill else values
    return interpolate(values), trimmed, passes


@pytest.mark.parametrize(
    ("name", "refill"), [("trim_mask", False), ("trim_interpolate", True)]
)
def test_trimming_matches_reference(result, tables, name, refill):
    cleaned = result(name, tables, "station_id", "day")
    daily_volumes = result("flow_daily_volume", tables, "station_id", "day")
    last_day = date(2020, 8, 31) if refill else date(2020, 12, 31)
    joined = cleaned[cleaned.day < last_day].merge(
        daily_volumes, on=["station_id", "day"], how="left"
    )
    assert cleaned.day.max() <= last_day
    assert_allclose(joined.raw_volume, joined.volume_y)
    for _, station in cleaned.groupby("station_id"):
        volume, trimmed, passes = reference_trim(
            list(station.day), station.raw_volume.to_numpy(), refill
        )
        assert_allclose(station.volume, volume)
        assert list(station.trimmed) == list(trimmed)
        assert set(station.passes) == {passes}
        assert not refill or set(station.converged) == {passes < 20}


def test_untrimmed_days_are_within_final_fences(result, tables):
    actual = result("cleaned_demand_fences", tables, "station_id", "day")
    assert_allclose(
        actual.volume, result("trim_mask", tables, "station_id", "day").volume
    )
    assert (
        actual.trimmed
        | actual.volume.between(actual.fence_low - 1e-6, actual.fence_high + 1e-6)
    ).all()
    for _, station in actual.groupby("station_id"):
        expected = reference_fences(
            list(station.day), station.volume.mask(station.trimmed).to_numpy()
        )
        assert_allclose(station[["fence_low", "fence_high"]], expected, atol=1e-9)


@pytest.mark.parametrize("decompose", [decompose_classical, decompose_stl])
def test_decomposition_recovers_linear_trend_and_seasonality(series, decompose):
    steps = np.arange(53)
    trend = 100 + 2.0 * steps
    seasonal = 10 * np.sin(2 * np.pi * steps / 12)
    components = to_sorted_pandas(
        decompose(series(a=trend + seasonal, short=[1.0] * 23), SERIES).where(
            "seasonal is not null"
        ),
        "day",
    )
    assert_allclose(components.seasonal, seasonal, atol=1e-6)
    assert_allclose(components.trend[6:-6], trend[6:-6], atol=1e-6)


def reference_loess(values: np.ndarray, span: int, positions: range) -> np.ndarray:
    x, fitted_values = np.arange(len(values)), []
    for position in positions:
        bandwidth = (
            sorted(abs(x - position))[min(span, len(x)) - 1]
            + max(span - len(x), 0) // 2
        )
        weights = np.clip(1 - (abs(x - position) / bandwidth) ** 3, 0, 1) ** 3
        fitted_values.append(np.polyfit(x - position, values, 1, w=np.sqrt(weights))[1])
    return np.array(fitted_values)


def test_partial_autocorrelation_solves_yule_walker_equations(result, tables):
    keys = ["station_id", "series"]
    expected = []
    for _, group in result("demand_acf", tables, *keys, "lag").groupby(keys):
        acf = group.acf.to_numpy()
        for lag in range(1, min(36, (group.n.iloc[0] - 1) // 2) + 1):
            expected.append(
                np.linalg.solve(
                    acf[abs(np.subtract.outer(range(lag), range(lag)))],
                    acf[1 : lag + 1],
                )[-1]
            )
    assert_allclose(
        result("demand_pacf", tables, *keys, "lag").pacf, expected, atol=1e-10
    )


def reference_dickey_fuller(y: np.ndarray) -> tuple[int, int, float]:
    def fit_ols(lags, start):
        x = np.array(
            [[1, y[t - 1], *np.diff(y[t - lags - 1 : t])] for t in range(start, len(y))]
        )
        beta, (ssr,), *_ = np.linalg.lstsq(x, np.diff(y)[start - 1 :])
        std_error = math.sqrt(ssr / (len(x) - lags - 2)) * np.linalg.norm(
            np.linalg.pinv(x)[1]
        )
        return len(x) * math.log(ssr) + 2 * lags, len(x), beta[1] / std_error

    max_lag = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    best_lag = min(range(max_lag + 1), key=lambda lags: fit_ols(lags, max_lag + 1)[0])
    return best_lag, *fit_ols(best_lag, best_lag + 1)[1:]


@pytest.mark.parametrize(
    ("name", "months"),
    [
        ("demand_adf_test", "flow_monthly_volume"),
        ("training_adf_test", "decompose_stl"),
    ],
)
def test_adf_statistics_match_reference(result, tables, name, months):
    expected = [
        reference_dickey_fuller(values)
        for _, station in result(months, tables, "station_id", "month_end").groupby(
            "station_id"
        )
        for values in (np.diff(station.volume), station.volume.to_numpy())
        if len(values) >= 24
    ]
    actual = result(name, tables, "station_id", "series")
    assert_allclose(
        actual[["used_lag", "observations", "statistic"]], expected, rtol=1e-9
    )


def test_adf_has_nominal_size_and_skips_degenerate_series(series):
    noise = np.random.default_rng(5).normal(size=(300, 120))
    random_walks = {f"walk {i}": steps.cumsum() for i, steps in enumerate(noise)}
    degenerate = {"flat": [2.0] * 40, "line": np.arange(40.0), "short": noise[0, :23]}
    adf_results = to_sorted_pandas(
        adf_test(series(noise=noise[0], **random_walks, **degenerate), SERIES), "key"
    ).set_index("key")
    assert set(adf_results.index) == {"noise", *random_walks}
    assert adf_results.p_value["noise"] < 0.001
    walk_results = adf_results.drop("noise")
    for level in (0.1, 0.5, 0.9):
        assert (walk_results.p_value < level).mean() == pytest.approx(level, abs=0.07)
    for percent in (1, 5, 10):
        mismatches = (walk_results.p_value < percent / 100) != (
            walk_results.statistic < walk_results[f"critical_{percent}"]
        )
        assert mismatches.mean() < 0.015
