"""Tests for the panel models against reference solutions computed on full design matrices."""

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from meterwell.definitions import load_definition
from meterwell.models import blocks
from meterwell.models.mixed_effects import fit_mixed_effects
from meterwell.models.random_effects import fit_random_effects
from meterwell.operators.panel import (
    Multiplier,
    Scaler,
    split_between_within_from_history,
    split_between_within,
)
from meterwell.plans.panel.dataset import CLASS_FEATURES, class_terms
from meterwell.plans.panel.fits import panel_holdout_errors
from meterwell.plans.panel.mixed import fixed_terms, random_terms
from meterwell.plans.panel.scenarios import SCENARIOS, Scenario, scenario_forecast
from meterwell.sources.tables import create_literal_table
from tests.support import (
    to_sorted_pandas,
    collect_sorted_rows,
    run_sql,
    student_two_sided,
)

FIXED_TERMS = fixed_terms("HB")
RANDOM_TERMS = random_terms("HB")


def pivot_to_wide(long_form: pd.DataFrame, index: list[str]) -> pd.DataFrame:
    wide = long_form.pivot(
        index=index, columns="feature", values=["x_between", "x_within"]
    )
    wide.columns = [
        feature + component.removeprefix("x") for component, feature in wide.columns
    ]
    return wide.assign(const=1.0)


def get_class_panel(result, tables, customer_class: str, split: str) -> pd.DataFrame:
    panel = result("panel_dataset", tables, "region")
    rows = panel[(panel.customer_class == customer_class) & (panel.split == split)]
    wide = (
        pivot_to_wide(rows, ["region", "year"])
        .assign(target=rows.groupby(["region", "year"]).target.first())
        .reset_index()
    )
    return wide.assign(time=wide.year)


def reference_random_effects(panel: pd.DataFrame, terms: list[str]) -> dict:
    def fit_ols(df):
        beta, _, rank, _ = np.linalg.lstsq(df[terms], df.target, rcond=1e-6)
        return beta, (df.target - df[terms] @ beta).to_numpy(), rank

    panel = panel.dropna(subset="target")
    data = panel[[*terms, "target"]]
    groups = data.groupby(panel.region)
    means = groups.transform("mean")
    sizes = groups.size()
    (_, within_resid, within_rank), (_, between_resid, between_rank) = fit_ols(
        data - means
    ), fit_ols(groups.mean())
    dof = len(data) - len(sizes) - within_rank, len(sizes) - between_rank
    residual_var = within_resid @ within_resid / dof[0] if dof[0] > 0 else 0
    entity_var = (
        max(
            0,
            between_resid @ between_resid / dof[1] - residual_var * (1 / sizes).mean(),
        )
        if dof[1] > 0
        else 0
    )

    theta = (
        1
        - np.sqrt(residual_var / (panel.region.map(sizes) * entity_var + residual_var))
        if residual_var
        else 0
    )
    transformed = data - means.mul(theta, axis=0)
    beta, residuals, _ = fit_ols(transformed)
    influence = np.linalg.pinv(transformed[terms], rtol=1e-6) * residuals
    return {
        "variances": [len(data), len(sizes), residual_var, entity_var],
        "degenerate": min(dof) <= 0,
        "estimate": beta,
        "std_error": np.linalg.norm(influence, axis=1),
        "covariance": influence @ influence.T,
        "r2": 1 - (residuals**2).mean() / transformed.target.var(ddof=0),
    }


def reference_reml_fit(
    panel: pd.DataFrame, fixed, random, covariance: np.ndarray, variance: float
):
    """Return twice the negative restricted log-likelihood, the GLS estimates and their standard errors."""
    x = panel[list(fixed)].to_numpy(float)
    z = panel[list(random)].to_numpy(float)
    y = panel.target.to_numpy()
    same_region = panel.region.to_numpy()[:, None] == panel.region.to_numpy()
    cholesky_factor = np.linalg.cholesky(
        same_region * (z @ covariance @ z.T) + variance * np.eye(len(y))
    )
    x = np.linalg.solve(cholesky_factor, x)
    y = np.linalg.solve(cholesky_factor, y)
    x_pinv = np.linalg.pinv(x)
    log_determinants = (
        np.log(np.diag(cholesky_factor)).sum()
        + np.log(np.linalg.svd(x, compute_uv=False)).sum()
    )
    return (
        2 * log_determinants + ((y - x @ x_pinv @ y) ** 2).sum(),
        x_pinv @ y,
        np.linalg.norm(x_pinv, axis=1),
    )


def make_synthetic_panel(
    num_regions: int, intercept_std: float, slope_std: float
) -> pd.DataFrame:
    rng = np.random.default_rng(9)
    region = np.repeat(np.arange(num_regions), rng.integers(1, 9, num_regions))
    x, noise = rng.normal(size=(2, len(region)))
    intercepts, slopes = rng.normal(size=(2, num_regions)) * [
        [intercept_std],
        [slope_std],
    ]
    target = 10 + intercepts[region] + (2 + slopes[region]) * x + noise
    return pd.DataFrame(
        {
            "region": region,
            "const": 1.0,
            "x": x,
            "copy": x,
            "zero": 0.0,
            "target": target,
        }
    )


def test_scaler_uses_training_statistics_only(spark):
    schema = "a double, constant double"
    scaler = Scaler.fit(
        create_literal_table(spark, [(1, 0.1), (3, 0.1)], schema), ["a", "constant"]
    )
    assert collect_sorted_rows(
        scaler.transform(create_literal_table(spark, [(1, 0.1), (5, 2.1)], schema))
    ) == [(-1, 0), (3, 2)]


def test_between_within_split_uses_current_or_historical_region_means(spark):
    history_df = create_literal_table(
        spark, [("a", 1), ("a", 2), ("a", 3)], "region string, x double"
    )
    current_df = create_literal_table(
        spark, [("a", 5), ("new", 7)], "region string, x double"
    )
    assert collect_sorted_rows(split_between_within(current_df, ["region"], ["x"])) == [
        ("a", 5, 5, 0),
        ("new", 7, 7, 0),
    ]
    assert collect_sorted_rows(
        split_between_within_from_history(current_df, history_df, "region", ["x"])
    ) == [("a", 5, 2, 3), ("new", 7, None, None)]


@pytest.mark.parametrize("regions", [2, 60])
def test_random_effects_with_collinear_terms_and_few_regions(spark, regions):
    panel = make_synthetic_panel(regions, 3, 0)
    terms = ["const", "x", "copy", "zero"]
    expected = reference_random_effects(panel, terms)
    fit = fit_random_effects(spark.createDataFrame(panel), "region", "target", terms)
    assert fit.variances.degenerate == expected["degenerate"] == (regions == 2)
    assert_allclose(
        [fit.variances.residual, fit.variances.entity], expected["variances"][2:]
    )
    assert_allclose(list(fit.coefficients.values()), expected["estimate"], atol=1e-9)
    assert_allclose(
        list(fit.robust_errors().values()), expected["std_error"], atol=1e-9
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_random_effects_are_numerically_stable_when_nearly_collinear(spark):
    panel = make_synthetic_panel(200, 3, 0)
    terms = ["const", "x", "copy"]
    panel["copy"] += 1e-5 * np.random.default_rng(1).normal(size=len(panel))
    expected = reference_random_effects(panel, terms)
    fit = fit_random_effects(spark.createDataFrame(panel), "region", "target", terms)
    assert_allclose(list(fit.coefficients.values()), expected["estimate"], rtol=1e-8)
    assert_allclose(
        list(fit.robust_errors().values()), expected["std_error"], rtol=1e-8
    )


@pytest.mark.parametrize("customer_class", CLASS_FEATURES)
def test_customer_class_models_match_reference(result, tables, customer_class):
    terms = class_terms(customer_class)
    expected = reference_random_effects(
        get_class_panel(result, tables, customer_class, "train"), terms
    )

    variances = (
        result("variance_components", tables, "customer_class")
        .set_index("customer_class")
        .loc[customer_class]
    )
    _, _, residual_var, entity_var = expected["variances"]
    assert_allclose(
        variances.iloc[:5].astype(float),
        [*expected["variances"], entity_var / (entity_var + residual_var)],
        rtol=1e-9,
    )
    assert variances.degenerate == expected["degenerate"]

    fit = (
        result("random_effects_fit", tables, "term")
        .set_index(["customer_class", "term"])
        .loc[customer_class]
    )
    expected_columns = [
        expected["estimate"],
        expected["std_error"],
        expected["estimate"] / expected["std_error"],
    ]
    assert len(fit) == len(terms)
    assert_allclose(fit.loc[terms].T, expected_columns, rtol=1e-8)


def test_r_squared_within_between_and_overall(result, sample_tables):
    actual = result(
        "random_effects_r_squared", sample_tables, "customer_class"
    ).set_index("customer_class")
    for customer_class in CLASS_FEATURES:
        train = get_class_panel(result, sample_tables, customer_class, "train").dropna(
            subset="target"
        )
        terms = class_terms(customer_class)
        predicted = train[terms] @ reference_random_effects(train, terms)["estimate"]
        rows = train[["target"]].assign(error=train.target - predicted)
        by_region = rows.groupby(train.region)
        components = rows - by_region.transform("mean"), by_region.mean(), rows
        assert_allclose(
            actual.loc[customer_class],
            [1 - (df.error**2).mean() / df.target.var(ddof=0) for df in components],
        )


def test_random_effects_inference_matches_reference(result, sample_tables):
    inference = result("random_effects_inference", sample_tables, "term").set_index(
        ["customer_class", "term"]
    )
    r_squared = result(
        "random_effects_r_squared", sample_tables, "customer_class"
    ).set_index("customer_class")
    for customer_class in CLASS_FEATURES:
        train = get_class_panel(result, sample_tables, customer_class, "train").dropna(
            subset="target"
        )
        terms = class_terms(customer_class)
        actual, expected = inference.loc[customer_class].loc[
            terms
        ], reference_random_effects(train, terms)
        slopes, dof = expected["estimate"][1:], len(train) - len(terms)
        assert_allclose(
            actual.f_statistic,
            slopes
            @ np.linalg.solve(expected["covariance"][1:, 1:], slopes)
            / len(slopes),
        )
        assert_allclose(
            actual[["observations", "r2", *r_squared]].iloc[0],
            [len(train), expected["r2"], *r_squared.loc[customer_class]],
        )
        p_values = [
            student_two_sided(t, dof)
            for t in expected["estimate"] / expected["std_error"]
        ]
        assert_allclose(actual.p_value, p_values, atol=1e-6)
        critical_values = (actual.ci_upper - actual.ci_lower) / 2 / actual.std_error
        assert_allclose(
            [student_two_sided(t, dof) for t in critical_values], 0.05, atol=1e-6
        )


def test_mixed_effects_inference_matches_reference(result, sample_tables):
    fit = result("mixed_effects_fit", sample_tables, "term").set_index("term").estimate
    covariance = np.array(
        [[fit[":".join(sorted([a, b]))] for a in RANDOM_TERMS] for b in RANDOM_TERMS]
    )
    train = get_class_panel(result, sample_tables, "HB", "train").dropna(
        subset="target"
    )
    deviance, _, std_errors = reference_reml_fit(
        train, FIXED_TERMS, RANDOM_TERMS, covariance, fit["variance"]
    )
    actual = (
        result("mixed_effects_inference", sample_tables, "term")
        .set_index("term")
        .loc[FIXED_TERMS]
    )
    assert_allclose(
        actual[["estimate", "std_error"]].T, [fit[FIXED_TERMS], std_errors], rtol=1e-5
    )
    assert_allclose(
        actual.log_likelihood,
        -(deviance + (len(train) - 22) * math.log(2 * math.pi)) / 2,
        atol=1e-3,
    )
    assert (set(actual.observations), set(actual.regions)) == (
        {len(train)},
        {train.region.nunique()},
    )


def test_collinear_terms_yield_no_f_statistic_or_log_likelihood(spark):
    panel = spark.createDataFrame(make_synthetic_panel(30, 3, 0))
    terms = ["const", "x", "copy"]
    assert fit_random_effects(panel, "region", "target", terms).f_statistic() is None
    assert (
        fit_mixed_effects(
            panel, "region", "target", terms, ["const"], max_steps=1
        ).log_likelihood
        is None
    )


def test_every_term_has_p_value_and_confidence_interval(result, sample_tables):
    actual = result(
        "panel_term_tests", sample_tables, "estimator", "customer_class", "term"
    )
    fit = result("random_effects_fit", sample_tables, "customer_class", "term")
    assert list(actual.term[actual.estimator == "mixed_effects"]) == sorted(FIXED_TERMS)
    assert_allclose(actual.z[actual.estimator == "random_effects"], fit.t_value)
    inference = result(
        "random_effects_inference", sample_tables, "customer_class", "term"
    )
    stat_columns = ["p_value", "ci_lower", "ci_upper"]
    assert_allclose(
        actual[actual.estimator == "random_effects"][stat_columns],
        inference[stat_columns],
        rtol=1e-6,
        atol=1e-12,
    )
    actual = actual[actual.estimator == "mixed_effects"]
    assert_allclose(
        actual.p_value, [math.erfc(abs(z) / math.sqrt(2)) for z in actual.z], atol=1e-12
    )
    assert_allclose(actual.estimate - actual.ci_lower, 1.959964 * actual.std_error)
    assert_allclose(actual.ci_upper - actual.estimate, 1.959964 * actual.std_error)


def test_mixed_effects_returns_gls_std_errors_and_logs_when_max_spread_is_reached(
    spark, caplog
):
    panel = make_synthetic_panel(80, 3, 1)
    terms = ["const", "x"]
    fit = fit_mixed_effects(
        spark.createDataFrame(panel), "region", "target", terms, terms, max_spread=1.5
    )
    assert not fit.converged
    assert "max_spread=1.5" in caplog.text
    covariance = np.reshape(list(fit.covariance.values()), (2, 2))
    *_, std_errors = reference_reml_fit(
        panel, terms, terms, covariance, fit.residual_variance
    )
    assert_allclose(list(fit.errors.values()), std_errors)


def test_holdout_errors_and_metrics(result, sample_tables):
    errors = result("panel_holdout_errors", sample_tables, "region").set_index(
        "customer_class"
    )
    metrics = result(
        "panel_holdout_metrics", sample_tables, "customer_class"
    ).set_index("customer_class")
    estimates = (
        result("random_effects_fit", sample_tables, "term")
        .set_index(["customer_class", "term"])
        .estimate
    )
    for customer_class in CLASS_FEATURES:
        test = get_class_panel(result, sample_tables, customer_class, "test")
        predicted = test[class_terms(customer_class)] @ estimates[customer_class]
        error = test.target - predicted
        assert_allclose(
            errors.loc[customer_class].drop(columns="region").T,
            [test.target, predicted, error, error / test.target],
        )

        mse, total = (error**2).mean(), test.target.sum()
        sums = [
            error.count(),
            total,
            total - error.sum(),
            error.sum(),
            error.sum() / total,
        ]
        scores = [error.abs().mean(), mse, mse**0.5, 1 - mse / test.target.var(ddof=0)]
        assert_allclose(metrics.loc[customer_class], [*sums, *scores])


def test_forecast_sums_regions_and_grosses_up_base_scenario(result, tables):
    keys = ["customer_class", "year"]
    share = result("metered_share_trend", tables, *keys).set_index(keys).share
    scenario_totals = result("scenario_region_forecast", tables, *keys).pivot_table(
        "predicted", keys, "scenario", "sum"
    )
    expected = (
        run_sql(load_definition("class_supply"), tables)
        .to_pandas()
        .set_index(keys)
        .reindex(share.index)
        .join(scenario_totals)
    )
    expected[0] /= share
    expected = np.vstack([expected, expected.loc["HB"] + expected.loc["ZB"]])
    assert_allclose(
        result("scenario_forecast", tables, *keys).drop(columns=keys), expected
    )


def test_multipliers_and_gross_up_are_configurable_per_scenario(
    spark, result, sample_tables
):
    keys = ["customer_class", "year"]
    scenarios = {
        1: Scenario(SCENARIOS[1].multipliers, gross_up=True),
        2: Scenario((Multiplier("population", 3),)),
    }
    custom = to_sorted_pandas(
        scenario_forecast(spark, sample_tables, scenarios).where(
            "customer_class != 'total'"
        ),
        *keys
    )
    default = result("scenario_forecast", sample_tables, *keys).merge(
        result("metered_share_trend", sample_tables, *keys)
    )
    assert "scenario_0" not in custom
    assert_allclose(custom.scenario_1, default.scenario_1 / default.share)
    assert not np.isclose(custom.scenario_2, default.scenario_2).any()


def test_mixed_effects_recovers_known_parameters(spark):
    panel = spark.createDataFrame(make_synthetic_panel(1500, 3, 0.5))
    fit = fit_mixed_effects(
        panel,
        "region",
        "target",
        ["const", "x", "copy", "zero"],
        ["const", "x", "zero"],
    )
    assert fit.converged
    assert fit.coefficients == pytest.approx(
        {"const": 10, "x": 1, "copy": 1, "zero": 0}, rel=0.03
    )
    std_devs = [fit.covariance[term, term] ** 0.5 for term in ("const", "x", "zero")]
    assert [*std_devs, fit.residual_variance] == pytest.approx([3, 0.5, 0, 1], rel=0.1)


def test_balanced_random_intercept_variance_std_errors_match_closed_form(spark):
    num_regions = 300
    num_years = 5
    rng = np.random.default_rng(3)
    target = 3 * rng.normal(size=(num_regions, 1)) + rng.normal(
        size=(num_regions, num_years)
    )
    panel = pd.DataFrame(
        {
            "region": np.arange(num_regions).repeat(num_years),
            "const": 1.0,
            "target": target.ravel(),
        }
    )
    std_errors = fit_mixed_effects(
        spark.createDataFrame(panel), "region", "target", ["const"], ["const"]
    ).variance_errors()

    ms_within = target.var(axis=1, ddof=1).mean()
    ms_between = num_years * target.mean(axis=1).var(ddof=1)
    ms_within_variance = 2 * ms_within**2 / (num_regions * (num_years - 1))
    assert_allclose(
        std_errors.residual_variance, math.sqrt(ms_within_variance), rtol=1e-3
    )
    intercept_var_std_error = (
        math.sqrt(2 * ms_between**2 / (num_regions - 1) + ms_within_variance)
        / num_years
    )
    assert_allclose(
        std_errors.covariance["const", "const"], intercept_var_std_error, rtol=1e-3
    )
    assert std_errors.definite


def test_observed_variance_std_errors_match_finite_difference_hessian(spark):
    panel = make_synthetic_panel(40, 3, 1)
    terms = ["const", "x"]
    fit = fit_mixed_effects(
        spark.createDataFrame(panel), "region", "target", terms, terms
    )
    pairs = [("const", "const"), ("const", "x"), ("x", "x")]
    estimates = np.array([*map(fit.covariance.get, pairs), fit.residual_variance])
    steps = 1e-3 * np.eye(4)

    def deviance(params):
        return reference_reml_fit(
            panel, terms, terms, params[[[0, 1], [1, 2]]], params[3]
        )[0]

    def second_derivative(a, b):
        return (
            sum(
                i * j * deviance(estimates + i * a + j * b)
                for i in (1, -1)
                for j in (1, -1)
            )
            / 4e-6
        )

    expected = np.sqrt(
        np.diag(
            np.linalg.inv([[second_derivative(a, b) / 2 for a in steps] for b in steps])
        )
    )
    std_errors = fit.variance_errors()
    observed = [
        std_error
        for std_error, _ in (
            *map(std_errors.covariance.get, pairs),
            std_errors.residual_variance,
        )
    ]
    assert_allclose(observed, expected, rtol=1e-3)


def test_household_covariance_std_errors_match_reference(result, sample_tables):
    actual = result(
        "mixed_effects_covariance_errors", sample_tables, "kind", "term"
    ).set_index("term")
    fit = result("mixed_effects_fit", sample_tables, "term").set_index("term")
    assert_allclose(actual.estimate, fit.estimate[actual.index], rtol=1e-6)
    train = get_class_panel(result, sample_tables, "HB", "train").dropna(
        subset="target"
    )
    same_region = train.region.to_numpy()[:, None] == train.region.to_numpy()
    cov_derivatives = []
    for a, b in actual.index[:-1].str.split(":"):
        cov_derivatives.append(
            same_region
            * (np.outer(train[a], train[b]) + (a != b) * np.outer(train[b], train[a]))
        )
    cov_derivatives = np.array([*cov_derivatives, np.eye(len(train))])
    contrasts = np.linalg.svd(train[FIXED_TERMS].to_numpy(float))[0][
        :, len(FIXED_TERMS) :
    ]
    covariance = np.tensordot(actual.estimate, cov_derivatives, 1)
    projection = contrasts @ np.linalg.solve(
        contrasts.T @ covariance @ contrasts, contrasts.T
    )
    working_variates = cov_derivatives @ projection @ train.target.to_numpy()
    expected_info = (
        np.einsum(
            "jab,kba->jk",
            projection @ cov_derivatives,
            projection @ cov_derivatives,
            optimize=True,
        )
        / 2
    )
    observed_info = working_variates @ projection @ working_variates.T - expected_info

    assert len(actual) == 67
    for std_errors, information in (
        (actual.std_error, observed_info),
        (actual.expected_std_error, expected_info),
    ):
        variances = np.diag(np.linalg.inv(information))
        assert_allclose(
            std_errors**2, np.where(variances > 0, variances, np.nan), rtol=1e-3
        )
    assert set(actual.definite) == {np.linalg.eigvalsh(observed_info).min() > 0}


def test_mixed_effects_rejects_too_few_rows(spark):
    panel = spark.createDataFrame(make_synthetic_panel(3, 1, 1).head(2))
    with pytest.raises(ValueError, match="more rows"):
        fit_mixed_effects(panel, "region", "target", ["const", "x"], ["const"])


@pytest.mark.usefixtures("like_a_cluster")
def test_tree_aggregation_combines_block_sums(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    panel = make_synthetic_panel(50, 1, 1)
    entity_blocks = blocks.EntityBlocks(
        spark.createDataFrame(panel), "region", ["const", "x"]
    )
    totals, sum_of_squares = entity_blocks.aggregate(
        lambda batch: [batch.sum(axis=(0, 1)), (batch[..., 0].sum(axis=1) ** 2).sum()]
    )
    assert_allclose(
        [*totals, sum_of_squares],
        [len(panel), panel.x.sum(), (panel.region.value_counts() ** 2).sum()],
    )


def test_household_mixed_effects_fit_maximises_restricted_likelihood(
    result, tables, sample_tables
):
    fit = result("mixed_effects_fit", tables, "kind", "term")
    estimates = fit.set_index(["kind", "term"]).estimate
    cov_by_pair = estimates["covariance"]
    covariance = np.array(
        [
            [cov_by_pair[":".join(sorted([a, b]))] for a in RANDOM_TERMS]
            for b in RANDOM_TERMS
        ]
    )
    variance = estimates["residual", "variance"]
    assert len(fit) == 89
    assert np.linalg.eigvalsh(covariance).min() > -1e-12 * covariance.max()

    train = get_class_panel(result, tables, "HB", "train").dropna()
    deviance, beta, std_errors = reference_reml_fit(
        train, FIXED_TERMS, RANDOM_TERMS, covariance, variance
    )
    assert (abs(estimates["fixed"][FIXED_TERMS] - beta) < 0.001 * std_errors).all()

    pooled_variance = np.linalg.lstsq(train[FIXED_TERMS], train.target)[1][0] / (
        len(train) - len(FIXED_TERMS)
    )
    alternatives = [(0 * covariance, pooled_variance)]
    assert fit.converged.all() or tables != sample_tables
    if fit.converged.all():
        perturbations = np.eye(len(covariance)) + 0.02 * np.random.default_rng(
            0
        ).normal(size=(20, *covariance.shape))
        alternatives += [
            (matrix @ covariance @ matrix.T, variance * matrix[0, 0])
            for matrix in perturbations
        ]
    assert all(
        reference_reml_fit(train, FIXED_TERMS, RANDOM_TERMS, *params)[0] > deviance
        for params in alternatives
    )


def test_mixed_effects_holdout_uses_fixed_effects_only(result, sample_tables):
    fixed_effects = (
        result("mixed_effects_fit", sample_tables, "kind", "term")
        .set_index(["kind", "term"])
        .estimate["fixed"]
    )
    test = get_class_panel(result, sample_tables, "HB", "test")
    expected = pd.DataFrame(
        {"actual": test.target, "predicted": test[fixed_effects.index] @ fixed_effects}
    )
    error = expected.actual - expected.predicted
    expected = expected.assign(
        error=error,
        rel_error=error / test.target,
        rmse=(error**2).mean() ** 0.5,
        total=error.sum() / test.target.sum(),
    )
    assert_allclose(
        result("mixed_effects_holdout", sample_tables, "region").drop(columns="region"),
        expected,
    )


def test_mixed_effects_estimator_supports_both_customer_classes(
    spark, result, sample_tables
):
    errors = to_sorted_pandas(
        panel_holdout_errors(spark, sample_tables, "mixed_effects"), "region"
    ).set_index("customer_class")
    assert_allclose(
        errors.predicted["HB"],
        result("mixed_effects_holdout", sample_tables, "region").predicted,
    )
    assert errors.predicted["ZB"].notna().all()
