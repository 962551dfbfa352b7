"""Per-group least-squares regression, computed from aggregated moments so that it scales to groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.distributions import (
    f_survival,
    student_t_p_value,
    with_t_confidence_interval,
)
from meterwell.functions.numeric import ColumnOrName, as_column
from meterwell.operators.joins import join_summary
from meterwell.operators.metrics import information_criteria
from meterwell.scratch import checkpoint

# A fit is treated as perfect if the unexplained fraction of the variation is at most this threshold.
PERFECT_FIT = 1e-13


def linear_fit_aggregates(y: ColumnOrName, x: ColumnOrName) -> list[Column]:
    """Return ``slope`` and ``intercept`` aggregates over rows with non-null ``y``; null if ``x`` does not vary."""
    x = F.when(as_column(y).isNotNull(), as_column(x))
    x_varies = F.min(x) < F.max(x)
    return [
        F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
        F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
    ]


def ols_with_category(
    df: DataFrame,
    keys: Sequence[str],
    y: str,
    x: str,
    category: str,
    confidence: float | None = None,
) -> DataFrame:
    """Regress ``y`` on a constant, ``x`` and a dummy variable for each ``category`` value except the smallest.

    Returns one row per group and ``term`` (``intercept``, the name of ``x``, or ``<category>=<value>``) with
    ``estimate``, ``std_error``, ``t_value``, ``p_value``, ``n`` and ``r2``. Groups with linearly dependent
    terms or no residual degrees of freedom are omitted. Passing ``confidence``, such as 0.95, adds each term's
    confidence interval as ``ci_lower`` and ``ci_upper``.

    The model is a set of parallel lines, one per category. The common slope and all standard errors are
    computed from per-category means and centred sums of squares, without building a design matrix.
    """
    terms = _fitted_terms(df, list(keys), y, x, category)
    t_value = F.try_divide("estimate", "std_error")
    ci_cols = []
    if confidence is not None:
        terms = with_t_confidence_interval(terms, F.col("freedom"), confidence)
        ci_cols = ["ci_lower", "ci_upper"]
    return terms.select(
        *keys,
        "term",
        "estimate",
        "std_error",
        t_value.alias("t_value"),
        student_t_p_value(t_value, F.col("freedom")).alias("p_value"),
        "n",
        "r2",
        *ci_cols,
    )


def ols_fit_summary(
    df: DataFrame, keys: Sequence[str], y: str, x: str, category: str
) -> DataFrame:
    """Return one row of goodness-of-fit statistics per group that :func:`ols_with_category` can fit.

    Columns are ``n``, ``terms``, ``r2``, ``adjusted_r2``, the overall F-test's ``f_value`` and ``p_value``,
    ``log_likelihood``, ``aic`` and ``bic``. The F-test and likelihood statistics are null for a perfect fit.
    """
    keys = list(keys)
    n, residual_dof = F.col("n"), F.col("freedom")
    log_likelihood = (
        -n / 2 * (F.log(2 * math.pi * F.col("variance") * residual_dof / n) + 1)
    )
    return (
        _fit_common_slope(_category_stats(df, keys, y, x, category), keys, category)
        .withColumns({"terms": n - residual_dof, "log_likelihood": log_likelihood})
        .select(
            *keys,
            "n",
            "terms",
            "r2",
            *_overall_f_test("f_value", "p_value"),
            "log_likelihood",
        )
        .withColumns(information_criteria("log_likelihood", "terms", "n"))
    )


def ols_inference(
    df: DataFrame,
    keys: Sequence[str],
    y: str,
    x: str,
    category: str,
    confidence: float = 0.95,
) -> DataFrame:
    """Return :func:`ols_with_category` estimates with confidence intervals, adjusted R-squared and the overall F-test.

    For a perfect fit, the confidence bounds equal the estimates and the F-test is null.
    """
    terms = with_t_confidence_interval(
        _fitted_terms(df, list(keys), y, x, category), F.col("freedom"), confidence
    )
    model_stats = _overall_f_test("f_statistic", "f_p_value")
    return terms.select(
        *keys, "term", "estimate", "ci_lower", "ci_upper", "n", *model_stats
    )


def fit_category_lines(
    df: DataFrame, keys: list[str], y: str, x: str, category: str
) -> DataFrame:
    """Fit the parallel lines of :func:`ols_with_category`, returning one row per fitted group and category.

    Each line has the group's ``slope`` and passes through the category's ``mean_x`` and ``mean_y``; ``rows`` is the
    category's row count. The group's residual ``variance`` is 0 for a perfect fit.
    """
    category_stats = _category_stats(df, keys, y, x, category)
    return join_summary(
        category_stats,
        _fit_common_slope(category_stats, keys, category),
        keys,
        spread_by=category,
    )


def _overall_f_test(statistic_col: str, p_value_col: str) -> list[Column]:
    """Return ``adjusted_r2`` and the F-test against the intercept-only model, aliased to the given names."""
    n = F.col("n")
    residual_dof = F.col("freedom")
    r2 = F.col("r2")
    model_dof = n - residual_dof - 1
    f_value = F.try_divide(
        F.greatest(r2, F.lit(0.0)) * residual_dof, (1 - r2) * model_dof
    )
    return [
        (1 - (1 - r2) * (n - 1) / residual_dof).alias("adjusted_r2"),
        f_value.alias(statistic_col),
        f_survival(f_value, model_dof, residual_dof).alias(p_value_col),
    ]


def _fitted_terms(
    df: DataFrame, keys: list[str], y: str, x: str, category: str
) -> DataFrame:
    return fit_category_lines(df, keys, y, x, category).select(
        *keys, F.inline(_terms(x, category)), "n", "r2", "freedom"
    )


def _category_stats(
    df: DataFrame, keys: list[str], y: str, x: str, category: str
) -> DataFrame:
    """Compute the means and centred sums of squares per group and category."""
    return checkpoint(
        df.dropna(subset=[y, x, category])
        .groupBy(*keys, category)
        .agg(
            F.count("*").alias("rows"),
            F.avg(x).alias("mean_x"),
            F.avg(y).alias("mean_y"),
            F.regr_sxx(y, x).alias("sxx"),
            F.regr_sxy(y, x).alias("sxy"),
            F.regr_syy(y, x).alias("syy"),
            F.min(y).alias("min_y"),
            F.max(y).alias("max_y"),
        )
    )


def _fit_common_slope(
    category_stats: DataFrame, keys: list[str], category: str
) -> DataFrame:
    """Return one row per group that can be fitted, with its reference (smallest) category's statistics as ``base``."""
    row_count, mean_y = F.col("rows"), F.col("mean_y")
    grand_means = category_stats.groupBy(*keys).agg(
        (F.sum(row_count * mean_y) / F.sum(row_count)).alias("grand_mean")
    )
    slope = F.try_divide(F.sum("sxy"), F.sum("sxx"))
    raw_residual_ss = F.sum("syy") - slope * F.sum("sxy")
    residual_ss = F.when(
        raw_residual_ss > PERFECT_FIT * F.sum("syy"), raw_residual_ss
    ).otherwise(0.0)
    total_ss = F.sum(F.col("syy") + row_count * (mean_y - F.col("grand_mean")) ** 2)
    residual_dof = F.sum(row_count) - F.count("*") - 1
    return (
        join_summary(category_stats, grand_means, keys, spread_by=category)
        .groupBy(*keys)
        .agg(
            F.sum(row_count).alias("n"),
            residual_dof.alias("freedom"),
            slope.alias("slope"),
            F.sum("sxx").alias("pooled_sxx"),
            F.try_divide(residual_ss, residual_dof).alias("variance"),
            F.when(
                F.min("min_y") < F.max("max_y"), 1 - F.try_divide(residual_ss, total_ss)
            ).alias("r2"),
            F.min(F.struct(category, "rows", "mean_x", "mean_y")).alias("base"),
        )
        .filter(F.col("slope").isNotNull() & (F.col("freedom") > 0))
    )


def _terms(x: str, category: str) -> Column:
    """Build a row's terms: the intercept and slope for the reference category, otherwise the offset from it."""
    base = F.col("base")
    slope = F.col("slope")
    pooled_sxx = F.col("pooled_sxx")

    def build_term(name: Column, estimate: Column, variance_factor: Column) -> Column:
        std_error = F.sqrt(F.col("variance") * variance_factor)
        return F.struct(
            name.alias("term"), estimate.alias("estimate"), std_error.alias("std_error")
        )

    def build_intercept_term(
        name: Column, mean_y: Column, mean_x: Column, inverse_count: Column
    ) -> Column:
        return build_term(
            name, mean_y - slope * mean_x, inverse_count + mean_x * mean_x / pooled_sxx
        )

    intercept = build_intercept_term(
        F.lit("intercept"), base.mean_y, base.mean_x, 1 / base.rows
    )
    offset = build_intercept_term(
        F.concat(F.lit(f"{category}="), F.col(category)),
        F.col("mean_y") - base.mean_y,
        F.col("mean_x") - base.mean_x,
        1 / F.col("rows") + 1 / base.rows,
    )
    base_terms = F.array(intercept, build_term(F.lit(x), slope, 1 / pooled_sxx))
    return F.when(F.col(category) == base[category], base_terms).otherwise(
        F.array(offset)
    )
