import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pytest
from numpy.testing import assert_allclose

from meterwell import cli
from meterwell.models.order_search import MAX_ORDERS, search_orders
from meterwell.operators.series import Series
from meterwell.plans.forecasts.demand import REGRESSION_MODEL
from meterwell.sources.tables import create_literal_table
from tests.support import to_sorted_pandas, collect_sorted_rows

SERIES = Series(("key",), "step", "value")
STATION_MONTH = ("station_id", "month_end")
FIRST_TEST_DAY = date(2019, 1, 1)


def empty_regressors(n: int) -> np.ndarray:
    return np.empty((n, 0))


def simulate_arma(
    n: int, ar: float, ma: float, seasonal_ma: float = 0.0, seed: int = 0
) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=n + 100)
    values = np.convolve(shocks, np.convolve([1, ma], [1, *[0] * 11, seasonal_ma]))[
        : n + 100
    ]
    for step in range(1, len(values)):
        values[step] += ar * values[step - 1]
    return values[100:]


def make_series_df(spark, **series_by_key):
    rows = [
        (key, step, value)
        for key, values in series_by_key.items()
        for step, value in enumerate(values)
    ]
    return create_literal_table(spark, rows, "key string, step int, value double")


def smallest_root(coefficients) -> float:
    return min(abs(np.roots([*reversed(list(coefficients)), 1])), default=math.inf)


def test_sarimax_term_tests_cover_every_fitted_station(result, sample_tables):
    summary = result("sarimax_fit_summary", sample_tables, "station_id")
    terms = result("sarimax_term_tests", sample_tables, "station_id", "term")
    assert set(summary.station_id[summary.status == "fitted"]) == set(terms.station_id)
    assert_allclose(
        terms.p_value, [math.erfc(abs(z) / math.sqrt(2)) for z in terms.z], atol=1e-12
    )
    assert_allclose(terms.ci_upper - terms.estimate, 1.959964 * terms.std_error)


def test_differenced_training_statistics_match_reference_formulas(
    result, sample_tables
):
    station_groups = result("decompose_stl", sample_tables, *STATION_MONTH).groupby(
        "station_id"
    )
    rolling_stats = result(
        "training_rolling_stats", sample_tables, *STATION_MONTH
    ).groupby("station_id")
    histograms = result(
        "training_distribution", sample_tables, "station_id", "bin"
    ).groupby("station_id")
    correlograms = result(
        "training_correlogram", sample_tables, "station_id", "lag"
    ).groupby("station_id")
    for station, rows in station_groups:
        diffs = rows.volume.diff().dropna()
        actual = correlograms.get_group(station)
        n, centred = len(diffs), (diffs - diffs.mean()).to_numpy()
        acf = np.correlate(centred, centred, "full")[n - 1 : n + 36] / (
            centred @ centred
        )
        toeplitz = acf[np.abs(np.subtract.outer(range(36), range(36)))]
        pacf = [
            (
                np.linalg.solve(toeplitz[:k, :k], acf[1 : k + 1])[-1]
                if 2 * k < n
                else np.nan
            )
            for k in range(1, 37)
        ]
        assert_allclose(actual[["acf", "pacf"]].T, [acf[1:], pacf])
        assert_allclose(
            actual.acf_band, 1.959964 * np.sqrt((2 * np.cumsum(acf[:-1] ** 2) - 1) / n)
        )
        assert_allclose(actual.pacf_band.dropna(), 1.959964 / math.sqrt(n))
        assert_allclose(
            rolling_stats.get_group(station).rolling_std,
            diffs.rolling(12, min_periods=1).std(),
        )
        assert list(histograms.get_group(station).months) == list(
            np.histogram(diffs, 20)[0]
        )


def test_correlogram_bands_include_raw_and_cleaned_series(result, sample_tables):
    key_cols = ["station_id", "series", "lag"]
    actual = result("correlogram_bands", sample_tables, *key_cols)
    acf, pacf = (
        result(name, sample_tables, *key_cols) for name in ("demand_acf", "demand_pacf")
    )
    raw = acf[acf.lag > 0].merge(pacf, "left", key_cols).drop(columns="series")
    cleaned = result("training_correlogram", sample_tables, "station_id", "lag")
    assert_allclose(
        actual.loc[actual.series != "training_change", raw.columns], raw, atol=1e-9
    )
    assert_allclose(
        actual.loc[actual.series == "training_change", cleaned.columns],
        cleaned,
        atol=1e-9,
    )
    assert list(actual.acf_significant) == list(actual.acf.abs() > actual.acf_band)
    assert list(actual.pacf_significant.dropna()) == list(
        (actual.pacf.abs() > actual.pacf_band)[2 * actual.lag < actual.n]
    )


def test_change_profile_stacks_monthly_and_histogram_metrics(result, sample_tables):
    profiles = result("training_change_profile", sample_tables, "position").groupby(
        ["station_id", "figure"]
    )
    station_groups = result("decompose_stl", sample_tables, *STATION_MONTH).groupby(
        "station_id"
    )
    assert len(profiles) == 10 * len(station_groups)
    for station, rows in station_groups:
        diffs = rows.volume.diff().dropna()
        steps = np.arange(1, len(rows))
        counts, edges = np.histogram(diffs, 20)
        expected = {
            "change": diffs,
            "trend": np.polyval(np.polyfit(steps, diffs, 1), steps),
            "rolling_mean": diffs.rolling(12, min_periods=1).mean(),
            "rolling_std": diffs.rolling(12, min_periods=1).std(),
            "bin_low": edges[:-1],
            "months": counts,
            "density": counts / len(diffs) / np.diff(edges),
        }
        for metric, values in expected.items():
            actual = profiles.get_group((station, metric))
            assert list(actual.position) == list(range(1, len(values) + 1))
            assert list(actual.month_end) == (
                [None] * 20 if len(values) == 20 else list(rows.month_end[1:])
            )
            assert_allclose(actual.value, values, atol=1e-9)


@pytest.mark.parametrize(("name", "level_error"), [("demand_forecast_exog", 0.08)])
def test_forecasts_are_accurate_on_held_out_months(
    result, sample_tables, name, level_error
):
    forecasts = result(name, sample_tables, *STATION_MONTH)
    assert forecasts.month_end.min() == date(2019, 1, 31)
    assert_allclose(
        forecasts.ci_upper - forecasts.forecast, 1.959964 * forecasts.y_hat_se
    )
    assert_allclose(
        forecasts.forecast - forecasts.ci_lower, 1.959964 * forecasts.y_hat_se
    )
    errors = [
        (rows.forecast - rows.actual, rows.actual)
        for _, rows in forecasts.groupby("station_id")
    ]
    assert (
        np.median([error.abs().sum() / actual.sum() for error, actual in errors])
        <= level_error
    )
    assert (
        np.median(
            [
                error.diff().abs().sum() / actual.diff().abs().sum()
                for error, actual in errors
            ]
        )
        <= 0.6
    )


def test_residual_statistics_match_reference_formulas(result, sample_tables):
    coefficients = result("sarimax_coefficients", sample_tables, "station_id")
    train_months = coefficients.groupby("station_id").train_months.first()
    residual_tests = result("residual_tests", sample_tables, "station_id").set_index(
        "station_id"
    )
    histograms = result(
        "residual_distribution", sample_tables, "station_id", "bin"
    ).groupby("station_id")
    for station, rows in result(
        "residual_diagnostics", sample_tables, *STATION_MONTH
    ).groupby("station_id"):
        n, centred = (
            len(rows),
            (rows.standardised - rows.standardised.mean()).to_numpy(),
        )
        acf = np.array([centred[lag:] @ centred[:-lag] for lag in range(1, 11)]) / (
            centred @ centred
        )
        skewness, kurtosis = (
            np.mean((centred / centred.std()) ** power) for power in (3, 4)
        )
        ljung_box = n * (n + 2) * (acf**2 / (n - np.arange(1, 11))).sum()
        jarque_bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)

        assert set(rows.n) == {n} == {train_months[station] - 13}
        assert_allclose(np.stack(rows.correlogram), [acf] * n)
        statistics = rows[["ljung_box", "skewness", "kurtosis", "jarque_bera"]]
        assert_allclose(statistics, [[ljung_box, skewness, kurtosis, jarque_bera]] * n)
        ranks = rows.standardised.rank(method="first")
        assert_allclose(
            rows.normal_quantile,
            [NormalDist().inv_cdf(rank / (n + 1)) for rank in ranks],
            atol=1e-12,
        )

        ljung_box_p = math.exp(-ljung_box / 2) * sum(
            (ljung_box / 2) ** k / math.factorial(k) for k in range(5)
        )
        assert_allclose(
            residual_tests.loc[station, ["ljung_box_p", "jarque_bera_p"]],
            [ljung_box_p, math.exp(-jarque_bera / 2)],
        )
        assert list(histograms.get_group(station).months) == list(
            np.histogram(rows.standardised, 10)[0]
        )


def test_joint_covariance_is_inverse_of_information_matrix_per_station(
    result, sample_tables
):
    residuals = (
        result("residual_diagnostics", sample_tables, *STATION_MONTH)
        .groupby("station_id")
        .standardised
    )
    term_pairs = result(
        "sarimax_joint_errors", sample_tables, "station_id", "term_a", "term_b"
    )
    assert term_pairs.groupby("station_id").size().to_dict() == dict.fromkeys(
        residuals.groups, 210
    )
    assert set(term_pairs.term_a) == set(REGRESSION_MODEL.terms) - {"days_in_month"}
    for station, rows in term_pairs.groupby("station_id"):
        upper = np.zeros((2, 20, 20))
        upper[:, *np.triu_indices(20)] = rows[["information", "covariance"]].T
        information, covariance = upper + np.triu(upper, 1).mT
        scale = np.sqrt(np.diag(information))
        assert_allclose(
            information @ covariance * scale / scale[:, None], np.eye(20), atol=1e-3
        )
        squared_residuals = residuals.get_group(station).to_numpy() ** 2
        subset_size = round(len(squared_residuals) / 3)
        assert set(rows.n) == {len(squared_residuals)}
        assert_allclose(
            rows.variance_ratio,
            squared_residuals[-subset_size:].sum()
            / squared_residuals[:subset_size].sum(),
        )


def test_order_search_stops_at_local_aic_minimum(result, sample_tables):
    candidates = result(
        "sarima_order_search", sample_tables, "station_id", "aic", *MAX_ORDERS
    )
    assert set(candidates.station_id) == set(
        result("decompose_stl", sample_tables, "station_id").station_id
    )
    has_intercept = candidates.d + candidates.seasonal_d == 0
    assert_allclose(
        candidates.aic,
        2 * (candidates[list(MAX_ORDERS)].sum(axis=1) + has_intercept + 1)
        - 2 * candidates.log_likelihood,
    )
    differencing_tests = result(
        "differencing_order_choice", sample_tables, "station_id"
    )
    for _, rows in candidates.groupby("station_id"):
        orders = [tuple(order) for order in rows[list(MAX_ORDERS)].to_numpy()]
        assert list(rows.is_best) == [True] + [False] * (len(rows) - 1)
        assert len(set(orders)) == len(orders)
        assert len(rows[["d", "seasonal_d"]].drop_duplicates()) == 1
        assert rows.merge(
            differencing_tests, on=["station_id", "d", "seasonal_d"]
        ).chosen.sum() == len(rows)
        assert any(order[:2] == (1, 1) for order in orders)
        for neighbour in orders[0] + np.vstack(
            [np.eye(4, dtype=int), -np.eye(4, dtype=int)]
        ):
            in_bounds = all(
                0 <= value <= limit
                for value, limit in zip(neighbour, MAX_ORDERS.values(), strict=True)
            )
            assert (tuple(neighbour) in orders) == in_bounds


def test_order_search_continues_after_failed_fits(spark):
    valid_series = list(simulate_arma(200, ar=0.4, ma=0, seed=4))
    max_orders = {"p": 1, "q": 1, "seasonal_p": 0, "seasonal_q": 0}
    series_df = make_series_df(spark, good=valid_series, wild=[*valid_series, math.inf])
    candidates = to_sorted_pandas(
        search_orders(
            series_df, SERIES, max_orders=max_orders, first_candidates=[(1, 1, 0, 0)]
        ),
        "key",
    )
    assert candidates[candidates.is_best][
        ["key", "p", "d", "q", "seasonal_d"]
    ].to_numpy().tolist() == [["good", 1, 0, 0, 0]]
    assert candidates.aic[candidates.key == "wild"].isna().tolist() == [True]


def test_diagnostics_respect_cli_period_options(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    period_args = ["--first-day", "2011-01-01", "--last-training-year", "2019"]
    for name, first_year in (("decompose_stl", 2011), ("one_step_predictions", 2018)):
        output = str(tmp_path / name)
        cli.main(["report", name, small_tables, "--output", output, *period_args])
        years = {
            month_end.year
            for (month_end,) in collect_sorted_rows(
                spark.read.parquet(output), "month_end"
            )
        }
        assert years == set(range(first_year, 2020))
