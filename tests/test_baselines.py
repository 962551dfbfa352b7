import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from meterwell.definitions import load_definition
from meterwell.operators.regression import ols_fit_summary
from meterwell.operators.residual_tests import ols_residual_tests
from meterwell.plans.supply.baseline import baseline_forecast
from meterwell.plans.supply.growth import supply_population_growth
from meterwell.sources.tables import create_literal_table
from tests.support import (
    to_sorted_pandas,
    collect_sorted_rows,
    run_sql,
    student_two_sided,
    write_tables,
)

# Synthetic sheets covering different degenerate cases. Each line is (type, year, demand).
EDGE_CASE_SHEETS = {
    "one line": [("a", 2010, 5)],
    "one year": [("a", 2010, demand) for demand in range(7)],
    "no freedom": [("a", 2010, 5), ("a", 2011, 9), ("b", 2012, 4)],
    "type follows year": [
        ("a", 2010, 5),
        ("a", 2010, 6),
        ("b", 2011, 4),
        ("b", 2011, 8),
    ],
    "perfect": [
        ("ab"[year % 2], year, 7 * year + year % 2) for year in range(2001, 2012)
    ],
    "constant": [("a", year, 3) for year in range(2001, 2012)],
}


@pytest.fixture(scope="module")
def awkward_sheets(tmp_path_factory):
    lines = [
        {
            "region": region,
            "line_no": line_no,
            "line_text": f";{line_type};{year}{';' * 31}{demand}",
        }
        for region, sheet in EDGE_CASE_SHEETS.items()
        for line_no, (line_type, year, demand) in enumerate(sheet, start=1)
    ]
    return write_tables(tmp_path_factory.mktemp("sheets"), supply_sheets=lines)


def test_baselines_are_fitted_on_train_split_and_scored_on_test_split(result, tables):
    lines = result("supply_sheet_read", tables, "region", "line_no").dropna(
        subset="demand"
    )
    actual = result("baseline_forecast", tables, "region", "line_no")
    assert_allclose(
        actual[["line_no", "year", "demand"]], lines[["line_no", "year", "demand"]]
    )

    def compute_r2(rows):
        return (
            1 - (rows.residual**2).mean() / rows.demand.var(ddof=0)
            if rows.demand.nunique() > 1
            else math.nan
        )

    for _, sheet in actual.groupby("region"):
        train = sheet[sheet.split == "train"]
        test = sheet[sheet.split == "test"]
        assert len(test) == math.ceil(len(sheet) / 5)
        coefficients = (
            np.polyfit(train.year, train.demand, 1)
            if train.year.nunique() > 1
            else [math.nan] * 2
        )
        predicted = np.polyval(coefficients, sheet.year)
        assert_allclose(
            sheet[["predicted", "residual"]].T,
            [predicted, sheet.demand - predicted],
            atol=1e-5,
        )
        expected = [
            *coefficients,
            test.residual.abs().mean(),
            (test.residual**2).mean() ** 0.5,
            compute_r2(train),
            compute_r2(test),
        ]
        assert_allclose(
            sheet[["slope", "intercept", "mae", "rmse", "r2_train", "r2_test"]],
            [expected] * len(sheet),
        )


def test_actuals_only_baseline_excludes_prior_forecasts(spark, result, small_tables):
    lines = result("supply_sheet_read", small_tables, "region", "line_no").dropna(
        subset="demand"
    )
    expected = lines[lines.kind == "actual"]
    actual = collect_sorted_rows(
        baseline_forecast(spark, small_tables, actuals_only=True), "region", "line_no"
    )
    assert actual == list(zip(expected.region, expected.line_no, strict=True))


def test_residual_histograms_match_numpy(result, sample_tables):
    fitted = result("baseline_forecast", sample_tables, "region").dropna(
        subset="residual"
    )
    residuals = fitted.groupby("region").residual
    actual = result("baseline_residual_distribution", sample_tables, "region", "bin")
    assert list(actual.lines) == [
        count for _, values in residuals for count in np.histogram(values, 10)[0]
    ]


def test_ols_summary_matches_least_squares_with_dummy_variables(result, tables):
    expected = {}
    for region, sheet in (
        result("supply_sheet_read", tables, "region")
        .dropna(subset="demand")
        .groupby("region")
    ):
        columns = {"intercept": np.ones(len(sheet)), "year": sheet.year}
        columns |= {
            f"type={line_type}": sheet.line_type == line_type
            for line_type in sorted(set(sheet.line_type))[1:]
        }
        design = np.column_stack(list(columns.values()))
        dof = len(sheet) - len(columns)
        beta, ssr, rank, _ = np.linalg.lstsq(design, sheet.demand)
        if dof > 0 and rank == len(columns):
            std_errors = np.linalg.norm(np.linalg.pinv(design), axis=1) * math.sqrt(
                ssr[0] / dof
            )
            r2 = 1 - ssr[0] / (len(sheet) * sheet.demand.var(ddof=0))
            for term, estimate, std_error in zip(
                columns, beta, std_errors, strict=True
            ):
                t = estimate / std_error
                expected[region, term] = [
                    estimate,
                    std_error,
                    t,
                    student_two_sided(t, dof),
                    len(sheet),
                    r2,
                ]

    actual = result("supply_ols_summary", tables, "region").set_index(
        ["region", "term"]
    )
    assert set(actual.index) == set(expected)
    assert_allclose(
        actual, [expected[key] for key in actual.index], rtol=1e-8, atol=1e-7
    )


def test_baseline_is_null_for_single_year_sheets(result, awkward_sheets):
    sheets = result("baseline_forecast", awkward_sheets, "region").groupby("region")
    assert sheets.size().to_dict() == {
        region: len(lines) for region, lines in EDGE_CASE_SHEETS.items()
    }
    first_rows = sheets.first()
    assert first_rows.loc[["one line", "one year"], "slope":].isna().all(axis=None)
    assert_allclose(
        first_rows.loc["constant", ["slope", "rmse", "r2_train"]].astype(float),
        [0, 0, math.nan],
    )


def test_degenerate_sheets_have_no_t_tests(result, awkward_sheets):
    actual = result("supply_ols_summary", awkward_sheets, "region", "term")
    assert list(actual.region) == ["constant"] * 2 + ["perfect"] * 3
    assert_allclose(actual.estimate, [3, 0, 0, 1, 7], atol=1e-6)
    assert_allclose(actual.r2, [math.nan] * 2 + [1] * 3)
    assert actual[["t_value", "p_value"]].isna().all(axis=None)


def test_confidence_intervals_are_symmetric_at_95_percent_level(result, small_tables):
    actual = result("supply_ols_bounds", small_tables, "region", "term")
    dof = actual.n - actual.groupby("region").term.transform("size")
    t_critical = (actual.ci_upper - actual.estimate) / actual.std_error
    assert len(actual) == len(result("supply_ols_summary", small_tables, "region")) > 0
    assert_allclose(list(map(student_two_sided, t_critical, dof)), 0.05, atol=1e-7)
    assert_allclose((actual.ci_lower + actual.ci_upper) / 2, actual.estimate)


def test_fit_summary_matches_worked_example(spark):
    # Parallel lines with slope 2 through the group means 3 and 9 give RSS = 4 and TSS = 74, with 3 degrees of freedom.
    points = [
        ("a", 0, 2),
        ("a", 1, 3),
        ("a", 2, 4),
        ("b", 0, 6),
        ("b", 1, 9),
        ("b", 2, 12),
        ("b", 3, None),
    ]
    df = create_literal_table(
        spark,
        [(None, *point) for point in points],
        "sheet string, kind string, x int, y int",
    )
    deviance = 6 * (math.log(2 * math.pi * 4 / 6) + 1)
    f_test = [35 / (4 / 3), (4 / 74) ** 1.5]
    expected = [
        6,
        3,
        70 / 74,
        1 - 20 / 222,
        *f_test,
        -deviance / 2,
        deviance + 6,
        deviance + 3 * math.log(6),
    ]
    assert_allclose(
        collect_sorted_rows(
            ols_fit_summary(df, ["sheet"], "y", "x", "kind").drop("sheet")
        ),
        [expected],
    )


def test_perfect_fits_have_no_f_test_and_zero_width_intervals(result, awkward_sheets):
    fits, terms = (
        result(name, awkward_sheets, "region")
        for name in ("supply_ols_fit", "supply_ols_bounds")
    )
    assert list(fits.region) == ["constant", "perfect"]
    assert_allclose(fits.adjusted_r2, [math.nan, 1])
    assert fits.loc[:, "f_value":].isna().all(axis=None)
    assert terms.ci_lower.equals(terms.estimate) and terms.ci_upper.equals(
        terms.estimate
    )


@pytest.mark.parametrize("sheets", ["small_tables", "awkward_sheets"])
def test_inference_combines_f_test_with_confidence_intervals(result, request, sheets):
    names = ("supply_ols_inference", "supply_ols_bounds")
    actual, terms = (
        result(name, request.getfixturevalue(sheets), "region", "term")
        for name in names
    )
    fits = (
        result("supply_ols_fit", request.getfixturevalue(sheets), "region")
        .set_index("region")
        .loc[actual.region]
    )
    term_columns = ["estimate", "ci_lower", "ci_upper", "n"]
    assert_allclose(actual[term_columns], terms[term_columns], atol=1e-6)
    assert_allclose(
        actual[["adjusted_r2", "f_statistic", "f_p_value"]],
        fits[["adjusted_r2", "f_value", "p_value"]],
    )


def reference_residual_tests(sheet: pd.DataFrame) -> list:
    """Compute residual diagnostics (except omnibus) from the full design matrix of a sheet sorted by line number."""
    dummies = [
        sheet.line_type == line_type for line_type in sorted(set(sheet.line_type))[1:]
    ]
    design = np.column_stack([np.ones(len(sheet)), sheet.year, *dummies])
    n = len(sheet)
    residuals = (
        sheet.demand - design @ np.linalg.lstsq(design, sheet.demand)[0]
    ).to_numpy()
    skewness, kurtosis = (
        ((residuals / residuals.std()) ** power).mean() for power in (3, 4)
    )
    jarque_bera = n / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    durbin_watson = (np.diff(residuals) ** 2).sum() / (residuals @ residuals)
    return [
        n,
        durbin_watson,
        skewness,
        kurtosis,
        jarque_bera,
        math.exp(-jarque_bera / 2),
        np.linalg.cond(design),
    ]


def reference_omnibus(n: int, skewness: float, kurtosis: float) -> float:
    y = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w = math.sqrt(math.sqrt(2 * beta - 2) - 1)
    alpha = math.sqrt(2 / (w * w - 1))
    z_skewness = math.log(y / alpha + math.hypot(y / alpha, 1)) / math.sqrt(math.log(w))
    x = (
        (kurtosis - 3 + 6 / (n + 1))
        * (n + 1)
        * math.sqrt((n + 3) * (n + 5) / (24 * n * (n - 2) * (n - 3)))
    )
    beta = (
        216
        * (n * n - 5 * n + 2) ** 2
        * (n + 3)
        * (n + 5)
        / (((n + 7) * (n + 9)) ** 2 * n * (n - 2) * (n - 3))
    )
    a = 6 + (16 + 8 * math.sqrt(beta + 4)) / beta
    z_kurtosis = (
        1 - 2 / (9 * a) - math.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    ) * math.sqrt(4.5 * a)
    return z_skewness**2 + z_kurtosis**2


def test_residual_diagnostics_match_reference_per_sheet(result, tables):
    sheets = (
        result("supply_sheet_read", tables, "region", "line_no")
        .dropna(subset="demand")
        .groupby("region")
    )
    actual = result("supply_ols_residual_tests", tables, "region").set_index("region")
    assert set(actual.index) == set(
        result("supply_ols_summary", tables, "region").region
    )
    expected = [
        reference_residual_tests(sheets.get_group(region)) for region in actual.index
    ]
    assert_allclose(
        actual.drop(columns=["omnibus", "omnibus_p_value"]),
        expected,
        rtol=1e-7,
        atol=1e-7,
    )
    omnibus = np.array(
        [
            reference_omnibus(n, *stats[1:3]) if n >= 8 else np.nan
            for n, *stats in expected
        ]
    )
    assert_allclose(
        [actual.omnibus, actual.omnibus_p_value],
        [omnibus, np.exp(-omnibus / 2)],
        atol=1e-6,
    )


def test_omnibus_rejects_five_percent_of_normal_samples(spark):
    noise = np.random.default_rng(0).normal(size=100_000)
    lines = pd.DataFrame(
        {
            "sheet": np.arange(100_000) // 50,
            "x": np.arange(100_000),
            "kind": "a",
            "y": noise,
        }
    )
    df = spark.createDataFrame(lines).selectExpr("*", "x AS line")
    actual = to_sorted_pandas(
        ols_residual_tests(df, ["sheet"], "y", "x", "kind", "line"), "sheet"
    )
    assert (actual.omnibus_p_value < 0.05).mean() == pytest.approx(0.05, abs=0.02)
    assert [actual.omnibus.mean(), actual.durbin_watson.mean()] == pytest.approx(
        [2, 2], abs=0.12
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_residual_diagnostics_handle_skewed_key_with_high_cardinality_line_types(spark):
    rng = np.random.default_rng(1)
    columns = {
        "line_type": rng.zipf(1.3, 2000).astype(str),
        "year": rng.integers(1990, 2030, 2000),
    }
    sheet = pd.DataFrame(
        columns | {"demand": rng.exponential(size=2000), "region": "hot"}
    ).reset_index()
    diagnostics_df = ols_residual_tests(
        spark.createDataFrame(sheet), ["region"], "demand", "year", "line_type", "index"
    )
    assert sheet.line_type.nunique() > 300
    (actual,) = collect_sorted_rows(
        diagnostics_df.drop("region", "omnibus", "omnibus_p_value")
    )
    assert_allclose(actual, reference_residual_tests(sheet), atol=1e-7)


def test_perfect_fits_have_only_a_condition_number(result, awkward_sheets):
    actual = result("supply_ols_residual_tests", awkward_sheets, "region").dropna(
        axis=1, how="all"
    )
    assert (list(actual.columns), list(actual.region)) == (
        ["region", "n", "condition_number"],
        ["constant", "perfect"],
    )


def test_prior_forecasts_are_compared_with_model_in_holdout_year(result, tables):
    join_keys = ["customer_class", "region", "year"]
    model_errors = result("panel_holdout_errors", tables, "region").assign(year=2018)[
        [*join_keys, "rel_error"]
    ]
    expected = (
        run_sql(load_definition("prior_forecast_errors"), tables)
        .to_pandas()
        .sort_values(join_keys)
    )
    expected = expected.merge(
        model_errors.rename(columns={"rel_error": "model_rel_error"}), "left", join_keys
    )
    actual = result("prior_forecast_accuracy", tables, *join_keys)
    pd.testing.assert_frame_equal(
        actual.drop(columns="model_closer"), expected, check_dtype=False
    )
    abs_errors = expected[["rel_error", "model_rel_error"]].dropna().abs()
    assert (
        actual.model_closer.dropna().to_dict()
        == (abs_errors.model_rel_error < abs_errors.rel_error).to_dict()
    )
    assert len(abs_errors)


def test_growth_uses_last_line_per_year_and_is_null_across_gaps(spark, tmp_path):
    yearly_demand = [
        (2010, 999),
        (2010, 200),
        (2011, 300),
        (2013, 0),
        (2014, 50),
        (2015, 60),
        (2015, ""),
    ]
    lines = [
        {
            "region": "North",
            "line_no": line_no,
            "line_text": f";levering/rekening;{year}{';' * 31}{demand}",
        }
        for line_no, (year, demand) in enumerate(yearly_demand, start=1)
    ]
    population_rows = [
        {
            "region": "North",
            "year": year,
            "scenario": scenario,
            "population": population,
        }
        for year, scenario, population in [
            (2009, 0, "2"),
            (2010, 0, "4"),
            (2011, 0, "5"),
            (2013, 1, "9"),
        ]
    ]
    growth_df = supply_population_growth(
        spark,
        write_tables(tmp_path, supply_sheets=lines, region_indicators=population_rows),
    )
    assert collect_sorted_rows(growth_df.drop("region")) == [
        (2010, 200, 4, None, 1, None),
        (2011, 300, 5, 0.5, 0.25, 0.25),
        (2013, 0, None, None, None, None),
        (2014, 50, None, None, None, None),
        (2015, None, None, None, None, None),
    ]
