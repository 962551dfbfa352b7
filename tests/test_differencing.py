"""Check the unit-root tests that select differencing orders against reference code and series of known order."""

import math

import numpy as np
import pytest
from numpy.testing import assert_allclose

from meterwell.models.order_search import best_coefficients, search_orders
from meterwell.operators.differencing import choose_differencing, kpss_test, ocsb_test
from meterwell.operators.series import Series
from meterwell.sources.tables import create_literal_table
from tests.support import to_sorted_pandas, physical_plan, collect_sorted_rows

SERIES = Series(("key",), "step", "value")


def make_series_df(spark, values_by_key: dict):
    rows = [
        (key, step, value)
        for key, points in values_by_key.items()
        for step, value in enumerate(points)
    ]
    return create_literal_table(spark, rows[::-1], "key string, step int, value double")


def reference_kpss(values) -> list:
    n = len(values)
    residuals = [value - sum(values) / len(values) for value in values]
    lags = int(4 * (n / 100) ** 0.25)
    covariances = [
        sum(residuals[t] * residuals[t - lag] for t in range(lag, n)) / n
        for lag in range(lags + 1)
    ]
    variance = covariances[0] + 2 * sum(
        (1 - lag / (lags + 1)) * covariances[lag] for lag in range(1, lags + 1)
    )
    statistic = sum(sum(residuals[: t + 1]) ** 2 for t in range(n)) / (n**2 * variance)
    return [
        n,
        lags,
        variance,
        statistic,
        np.interp(statistic, [0.347, 0.463, 0.574, 0.739], [0.1, 0.05, 0.025, 0.01]),
    ]


def reference_ocsb(x) -> list:
    months = range(16, len(x))
    first_diff, seasonal_diff = (
        {t: x[t] - x[t - lag] for t in range(lag, len(x))} for lag in (1, 12)
    )
    double_diff = {
        t: seasonal_diff[t] - seasonal_diff[t - 1] for t in range(13, len(x))
    }
    target = np.array([double_diff[t] for t in months])
    fits = []
    for k in range(4):
        lagged = np.array(
            [[double_diff[t - j] for j in range(1, k + 1)] for t in months]
        )
        weights = np.linalg.solve(lagged.T @ lagged, lagged.T @ target)
        filtered = [
            [
                z[t - lag]
                - sum(weight * z[t - lag - j] for j, weight in enumerate(weights, 1))
                for t in months
            ]
            for z, lag in ((seasonal_diff, 1), (first_diff, 12))
        ]
        design = np.column_stack([lagged, *filtered])
        inverse = np.linalg.inv(design.T @ design)
        beta = inverse @ design.T @ target
        ssr = ((target - design @ beta) ** 2).sum()
        statistic = beta[-1] / math.sqrt(inverse[-1, -1] * ssr / (len(months) - k - 2))
        fits.append(
            (len(months) * math.log(ssr / len(months)) + 2 * (k + 2), k, statistic)
        )
    _, k, statistic = min(fits)
    return [len(months), k, statistic, int(statistic > -1.803)]


def test_ocsb_and_kpss_reports_match_reference(result, tables):
    months = result("decompose_stl", tables, "station_id", "month_end")
    ocsb_report = result("seasonal_unit_root_test", tables, "station_id").set_index(
        "station_id"
    )
    kpss_report = result(
        "differencing_order_choice", tables, "station_id", "d"
    ).set_index("station_id")
    assert (
        list(ocsb_report.index)
        == list(kpss_report.index.unique())
        == list(months.station_id.unique())
    )
    for station, rows in months.groupby("station_id"):
        x = np.diff(rows.volume)
        assert_allclose(ocsb_report.loc[station], reference_ocsb(x), rtol=1e-7)
        seasonal_d = ocsb_report.seasonal_d[station]
        expected = [
            [
                d,
                seasonal_d,
                *reference_kpss(np.diff(x[12:] - x[:-12] if seasonal_d else x, d)),
            ]
            for d in range(4)
        ]
        assert_allclose(
            kpss_report.loc[station].drop(columns="chosen"), expected, rtol=1e-7
        )
        expected_d = min((row[0] for row in expected if row[5] <= 0.463), default=3)
        assert list(kpss_report.chosen[station]) == [d == expected_d for d in range(4)]


def test_kpss_matches_reference_in_every_p_value_interval(spark):
    noise = np.random.default_rng(0).normal(size=100)
    values = {f"{step:02}": noise + step * np.arange(100) / 2000 for step in range(40)}
    kpss_df = kpss_test(make_series_df(spark, values), SERIES)
    actual = to_sorted_pandas(kpss_df, "key").drop(columns="key")
    assert_allclose(actual, [reference_kpss(points) for points in values.values()])
    assert set(np.searchsorted([0.347, 0.463, 0.574, 0.739], actual.statistic)) == set(
        range(5)
    )
    assert "Python" not in physical_plan(kpss_df)


def test_random_walks_are_differenced_and_white_noise_is_not(spark):
    cases = {
        "noise": ((0, 0), lambda shocks: shocks),
        "walk": ((1, 0), np.cumsum),
        "walk of a walk": ((2, 0), lambda shocks: shocks.cumsum().cumsum()),
        "seasonal walk": (
            (0, 1),
            lambda shocks: shocks.reshape(-1, 12).cumsum(axis=0).ravel(),
        ),
        "both walks": (
            (1, 1),
            lambda shocks: shocks.reshape(-1, 12).cumsum(axis=0).cumsum(),
        ),
    }
    rng = np.random.default_rng(1)
    values = {
        f"{name}/{run}": generate(rng.normal(size=360))
        for name, (_, generate) in cases.items()
        for run in range(20)
    }
    chosen = collect_sorted_rows(
        choose_differencing(make_series_df(spark, values), SERIES).where("chosen"),
        "key",
        "d",
        "seasonal_d",
    )
    assert len(chosen) == len(values)
    for name, (expected_orders, _) in cases.items():
        assert (
            sum(
                row[1:] == expected_orders
                for row in chosen
                if row[0].startswith(f"{name}/")
            )
            >= 16
        ), name


def test_degenerate_series_have_null_statistic_and_high_degree_trend_gets_max_order(
    spark,
):
    values = {
        "constant": [5.0] * 60,
        "infinite": [1.0, math.inf] * 30,
        "line": [0.1 * step for step in range(60)],
    }
    values |= {"power": [float(step) ** 5 for step in range(60)], "short": [None, 1.0]}
    df = make_series_df(spark, values)
    ocsb_rows = collect_sorted_rows(ocsb_test(df.where("key != 'power'"), SERIES))
    assert ocsb_rows == [
        (key, 44 * (key != "short"), None, None, 0) for key in values if key != "power"
    ]
    chosen = collect_sorted_rows(
        choose_differencing(df, SERIES).where("chosen"), "key", "d", "p_value"
    )
    assert [row[1:] for row in chosen] == [
        (0, None),
        (0, None),
        (1, None),
        (3, 0.01),
        (0, None),
    ]


@pytest.mark.parametrize("given", [None, (2, 1)])
def test_order_search_uses_inferred_or_explicit_differencing(spark, given):
    random_walk_df = make_series_df(
        spark, {"walk": np.random.default_rng(2).normal(size=150).cumsum()}
    )
    differencing_df = given and create_literal_table(
        spark, [("walk", *given)], "key string, d int, seasonal_d int"
    )
    max_orders = dict.fromkeys(("p", "q", "seasonal_p", "seasonal_q"), 0)
    candidates_df = search_orders(
        random_walk_df,
        SERIES,
        max_orders=max_orders,
        first_candidates=[(0, 0, 0, 0)],
        differencing=differencing_df,
    )
    assert collect_sorted_rows(candidates_df, "d", "seasonal_d") == [given or (1, 0)]


def test_undifferenced_series_is_fitted_with_intercept(spark):
    noise = 50 + np.random.default_rng(3).normal(size=150)
    df = make_series_df(spark, {"noise": noise})
    max_orders = dict.fromkeys(("p", "q", "seasonal_p", "seasonal_q"), 0)
    candidates_df = search_orders(
        df, SERIES, max_orders=max_orders, first_candidates=[(0, 0, 0, 0)]
    )
    assert collect_sorted_rows(candidates_df, "d", "seasonal_d", "parameters") == [
        (0, 0, 2)
    ]
    terms = dict(
        collect_sorted_rows(
            best_coefficients(df, SERIES, candidates_df), "term", "estimate"
        )
    )
    assert terms == pytest.approx({"intercept": noise.mean(), "sigma2": noise.var()})
