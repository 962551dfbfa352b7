"""Mixed-effects model with a time trend, plus a random intercept and random within slopes per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.distributions import normal_test
from meterwell.models.mixed_effects import MixedFit, fit_mixed_effects
from meterwell.operators.metrics import accuracy_metrics, row_error_columns
from meterwell.operators.panel import linear_prediction, within
from meterwell.plans.panel.dataset import (
    CLASS_FEATURES,
    CONSTANT,
    TIME,
    Panel,
    class_terms,
    build_hold_out_panel,
)
from meterwell.plans.panel.targets import HOUSEHOLDS
from meterwell.sources.tables import create_literal_table


def fixed_terms(customer_class: str) -> list[str]:
    return [*class_terms(customer_class), TIME]


def random_terms(customer_class: str) -> list[str]:
    return [CONSTANT, *map(within, CLASS_FEATURES[customer_class])]


def fit_mixed(panel: Panel, customer_class: str) -> MixedFit:
    """Fit the mixed-effects model for a customer class on the panel's training years."""
    train = panel.part("train", customer_class)
    return fit_mixed_effects(
        train,
        "region",
        "target",
        fixed_terms(customer_class),
        random_terms(customer_class),
    )


def mixed_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the household model's fixed effects, random-effect covariances and residual variance."""
    fit = fit_mixed(build_hold_out_panel(spark, data_dir), HOUSEHOLDS)
    rows = [
        *(("fixed", term, estimate) for term, estimate in fit.coefficients.items()),
        *(
            ("covariance", f"{a}:{b}", estimate)
            for (a, b), estimate in fit.covariance.items()
            if a <= b
        ),
        ("residual", "variance", fit.residual_variance),
    ]
    estimates = create_literal_table(
        spark, rows, "kind string, term string, estimate double"
    )
    return estimates.withColumn("converged", F.lit(fit.converged))


def mixed_effects_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-tests and 95% confidence intervals for the household model's fixed effects, and its REML log-likelihood.

    Standard errors and the log-likelihood are null if the terms are linearly dependent. A fit that did not converge
    still reports all statistics.
    """
    fit = fit_mixed(build_hold_out_panel(spark, data_dir), HOUSEHOLDS)
    std_errors = {} if fit.log_likelihood is None else fit.errors
    fit_stats = fit.observations, fit.entities, fit.log_likelihood, fit.converged
    estimates = create_literal_table(
        spark,
        [
            (term, estimate, std_errors.get(term), *fit_stats)
            for term, estimate in fit.coefficients.items()
        ],
        "term string, estimate double, std_error double, "
        "observations bigint, regions bigint, log_likelihood double, converged boolean",
    )
    test_columns = (
        column.alias(name)
        for name, column in normal_test("estimate", "std_error").items()
    )
    return estimates.select(
        *estimates.columns[:3], *test_columns, *estimates.columns[3:]
    )


def mixed_effects_covariance_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard errors for the household model's variance and covariance estimates.

    ``std_error`` is based on the observed information matrix and is reliable when ``definite`` is true.
    ``expected_std_error`` is based on the expected information matrix. Both are null if the fixed terms are linearly
    dependent, because the likelihood is then undefined. A fit that did not converge still reports all statistics.
    """
    fit = fit_mixed(build_hold_out_panel(spark, data_dir), HOUSEHOLDS)
    cov_errors, residual_errors, is_definite = (
        dict.fromkeys(fit.covariance, (None, None)),
        (None, None),
        None,
    )
    if fit.log_likelihood is not None:
        cov_errors, residual_errors, is_definite = fit.variance_errors()
    rows = [
        *(
            ("covariance", f"{a}:{b}", value, *cov_errors[a, b])
            for (a, b), value in fit.covariance.items()
            if a <= b
        ),
        ("residual", "variance", fit.residual_variance, *residual_errors),
    ]
    return create_literal_table(
        spark,
        [(*row, is_definite, fit.converged) for row in rows],
        "kind string, term string, estimate double, std_error double, expected_std_error double, "
        "definite boolean, converged boolean",
    )


def mixed_effects_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict household consumption in the holdout year from the fixed effects only, and add error metrics."""
    panel = build_hold_out_panel(spark, data_dir)
    predicted = linear_prediction(fit_mixed(panel, HOUSEHOLDS).coefficients).alias(
        "predicted"
    )
    predictions = panel.part("test", HOUSEHOLDS).select(
        "region", F.col("target").alias("actual"), predicted
    )
    metrics = accuracy_metrics("actual", "predicted")
    overall_metrics = predictions.agg(
        F.struct(metrics["rmse"], metrics["total_rel_error"])
    ).scalar()
    with_errors = predictions.withColumns(row_error_columns("actual", "predicted"))
    return with_errors.withColumn("overall", overall_metrics).select(
        *with_errors.columns, "overall.*"
    )
