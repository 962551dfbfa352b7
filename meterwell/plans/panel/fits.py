"""Fit a random-effects model per customer class and evaluate it on the holdout year."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.distributions import (
    f_survival,
    normal_test,
    student_t_p_value,
    with_t_confidence_interval,
)
from meterwell.models.mixed_effects import MixedFit
from meterwell.models.random_effects import RandomEffectsFit, fit_random_effects
from meterwell.operators.metrics import accuracy_metrics, row_error_columns
from meterwell.operators.panel import linear_prediction
from meterwell.plans.panel.dataset import (
    CLASS_FEATURES,
    Panel,
    class_terms,
    build_hold_out_panel,
    expression_by_class,
)
from meterwell.plans.panel.mixed import fit_mixed
from meterwell.plans.panel.targets import HOUSEHOLDS
from meterwell.session import run_concurrently
from meterwell.sources.tables import create_literal_table


def fit_random(panel: Panel, customer_class: str) -> RandomEffectsFit:
    """Fit a random-effects model to one customer class's target on the training split."""
    return fit_random_effects(
        panel.part("train", customer_class),
        "region",
        "target",
        class_terms(customer_class),
    )


ESTIMATORS = {"random_effects": fit_random, "mixed_effects": fit_mixed}
DEFAULT_ESTIMATOR = "random_effects"


def fit_classes(
    panel: Panel, estimator: str = DEFAULT_ESTIMATOR
) -> dict[str, RandomEffectsFit | MixedFit]:
    """Fit one model per customer class with the named estimator."""
    fit_tasks = (partial(ESTIMATORS[estimator], panel, name) for name in CLASS_FEATURES)
    return dict(
        zip(
            CLASS_FEATURES,
            run_concurrently(panel.rows.sparkSession, *fit_tasks),
            strict=True,
        )
    )


def predict_by_class(panel: Panel, estimator: str) -> Column:
    """Fit a model per customer class and return an expression that scores each row with its class's model.

    Region effects are excluded, so unseen regions can also be scored.
    """
    return expression_by_class(
        {
            name: linear_prediction(fit.coefficients)
            for name, fit in fit_classes(panel, estimator).items()
        }
    )


def variance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose unexplained consumption variance into between-region and within-region components."""
    return create_literal_table(
        spark,
        [
            (name, *fit.variances)
            for name, fit in fit_classes(build_hold_out_panel(spark, data_dir)).items()
        ],
        "customer_class string, observations bigint, regions bigint, residual_variance double, "
        "region_variance double, region_share double, degenerate boolean",
    )


def random_effects_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer class's model coefficients with heteroskedasticity-robust standard errors."""
    rows = [
        (name, term, fit.coefficients[term], std_error)
        for name, fit in fit_classes(build_hold_out_panel(spark, data_dir)).items()
        for term, std_error in fit.robust_errors().items()
    ]
    coefficients_df = create_literal_table(
        spark,
        rows,
        "customer_class string, term string, estimate double, std_error double",
    )
    return coefficients_df.withColumn("t_value", F.try_divide("estimate", "std_error"))


def random_effects_r_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the within, between and overall R-squared of each customer class's model."""
    rows = [
        (name, *fit.r_squared().values())
        for name, fit in fit_classes(build_hold_out_panel(spark, data_dir)).items()
    ]
    return create_literal_table(
        spark,
        rows,
        "customer_class string, r2_within double, r2_between double, r2_overall double",
    )


def _inference_rows(customer_class: str, fit: RandomEffectsFit) -> list[tuple]:
    r2_by_type = fit.r_squared()
    r2_values = (
        fit.fitted_r_squared(),
        r2_by_type["overall"],
        r2_by_type["between"],
        r2_by_type["within"],
    )
    model_stats = fit.rank, fit.variances.observations, *r2_values, fit.f_statistic()
    std_errors = fit.robust_errors()
    return [
        (customer_class, term, estimate, std_errors[term], *model_stats)
        for term, estimate in fit.coefficients.items()
    ]


def random_effects_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return t-tests and 95% confidence intervals per term, with each class's R-squared values and joint F-test."""
    inference_tasks = (
        partial(_inference_rows, *class_and_fit)
        for class_and_fit in fit_classes(build_hold_out_panel(spark, data_dir)).items()
    )
    inference_df = create_literal_table(
        spark,
        [row for rows in run_concurrently(spark, *inference_tasks) for row in rows],
        "customer_class string, term string, estimate double, std_error double, rank int, observations bigint, "
        "r2 double, r2_overall double, r2_between double, r2_within double, f_statistic double",
    )
    rank = F.col("rank")
    observations = F.col("observations")
    residual_dof = F.when(observations > rank, observations - rank)
    return with_t_confidence_interval(inference_df, residual_dof).select(
        "customer_class",
        "term",
        "estimate",
        "std_error",
        student_t_p_value(F.try_divide("estimate", "std_error"), residual_dof).alias(
            "p_value"
        ),
        "ci_lower",
        "ci_upper",
        observations,
        "r2",
        "r2_overall",
        "r2_between",
        "r2_within",
        "f_statistic",
        f_survival(F.col("f_statistic"), rank - 1, residual_dof).alias("f_p_value"),
    )


def panel_term_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coefficient significance tests for both random-effects models and the household mixed-effects model.

    As in the per-model reports, p-values and 95% confidence intervals use Student's t distribution for the
    random-effects models and the normal distribution for the mixed-effects model.
    """
    panel = build_hold_out_panel(spark, data_dir)
    schema = "estimator string, customer_class string, term string, estimate double, std_error double, freedom bigint"

    def build_term_table(
        estimator: str,
        name: str,
        fit: RandomEffectsFit | MixedFit,
        std_errors: dict,
        residual_dof: int,
    ) -> DataFrame:
        rows = [
            (estimator, name, term, estimate, std_errors[term], residual_dof)
            for term, estimate in fit.coefficients.items()
        ]
        return create_literal_table(spark, rows, schema).withColumns(
            normal_test("estimate", "std_error")
        )

    mixed_fit = fit_mixed(panel, HOUSEHOLDS)
    residual_dof = F.when(F.col("freedom") > 0, F.col("freedom"))
    result_df = build_term_table(
        "mixed_effects", HOUSEHOLDS, mixed_fit, mixed_fit.errors, 0
    )
    for name, fit in fit_classes(panel).items():
        terms_df = build_term_table(
            "random_effects",
            name,
            fit,
            fit.robust_errors(),
            fit.variances.observations - fit.rank,
        )
        t_tests_df = with_t_confidence_interval(terms_df, residual_dof).withColumn(
            "p_value", student_t_p_value(F.col("z"), residual_dof)
        )
        result_df = result_df.unionByName(t_tests_df)
    return result_df.drop("freedom")


def panel_holdout_errors(
    spark: SparkSession, data_dir: str, estimator: str = DEFAULT_ESTIMATOR
) -> DataFrame:
    """Return predicted consumption and prediction errors per customer class and region for the holdout year."""
    panel = build_hold_out_panel(spark, data_dir)
    predicted = predict_by_class(panel, estimator).alias("predicted")
    scored_df = panel.part("test").select(
        "customer_class", "region", F.col("target").alias("actual"), predicted
    )
    return scored_df.withColumns(row_error_columns("actual", "predicted"))


def panel_holdout_metrics(
    spark: SparkSession, data_dir: str, estimator: str = DEFAULT_ESTIMATOR
) -> DataFrame:
    """Aggregate accuracy metrics per customer class for the holdout year."""
    errors_df = panel_holdout_errors(spark, data_dir, estimator).filter(
        F.isnotnull("actual")
    )
    metrics = accuracy_metrics("actual", "predicted").values()
    return errors_df.groupBy("customer_class").agg(
        F.count("*").alias("regions"), *metrics
    )
