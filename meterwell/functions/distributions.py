"""Probability distributions for test statistics.

Spark SQL has no error or beta functions, so they are called via ``java_method`` from Apache Commons Math,
which ships with Spark. This keeps evaluation in the JVM and at full precision.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Critical z value for a two-sided 95% confidence interval.
Z_95 = 1.959964


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.java_method(
        F.lit(f"org.apache.commons.math3.special.{class_name}"),
        F.lit(method),
        *double_args,
    )
    return F.when(F.forall(F.array(*double_args), F.isnotnull), result.cast("double"))


def normal_density(x: Column, mean: Column, std: Column) -> Column:
    return F.try_divide(
        F.exp(-F.pow(F.try_divide(x - mean, std), 2) / 2), std * math.sqrt(2 * math.pi)
    )


def normal_cdf(z: Column) -> Column:
    """Evaluate the standard normal cumulative distribution function at ``z``."""
    return _call_special_function("Erf", "erfc", -z / math.sqrt(2)) / 2


def normal_test(estimate: str, std_error: str) -> dict[str, Column]:
    """Return ``z``, the two-sided ``p_value`` and the 95% confidence bounds for a z-test against 0."""
    z = F.try_divide(estimate, std_error)
    margin = Z_95 * F.col(std_error)
    bounds = {
        "ci_lower": F.col(estimate) - margin,
        "ci_upper": F.col(estimate) + margin,
    }
    return {"z": z, "p_value": 2 * normal_cdf(-F.abs(z)), **bounds}


def normal_quantile(probability: Column) -> Column:
    """Return the standard normal quantile, the inverse of :func:`normal_cdf`."""
    return math.sqrt(2) * _call_special_function("Erf", "erfInv", 2 * probability - 1)


def student_t_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t-distribution."""
    beta_x = degrees_of_freedom / (degrees_of_freedom + t * t)
    return _call_special_function(
        "Beta", "regularizedBeta", beta_x, degrees_of_freedom / 2, F.lit(0.5)
    )


def student_t_critical_value(alpha: float, degrees_of_freedom: Column) -> Column:
    """Return the two-sided critical t value at significance level ``alpha``.

    Inverts :func:`student_t_p_value` by bisection on ``arctan(t)``, which keeps the search interval bounded.
    """

    def bisection_step(angle: Column, step: Column) -> Column:
        return (
            angle
            + F.signum(student_t_p_value(F.tan(angle), degrees_of_freedom) - alpha)
            * step
        )

    steps = F.transform(
        F.sequence(F.lit(3), F.lit(50)), lambda exponent: math.pi / F.pow(2, exponent)
    )
    return F.aggregate(steps, F.lit(math.pi / 4), bisection_step, F.tan)


def with_t_confidence_interval(
    df: DataFrame, degrees_of_freedom: Column, confidence: float = 0.95
) -> DataFrame:
    """Add ``ci_lower`` and ``ci_upper`` to a DataFrame with ``estimate`` and ``std_error`` columns."""
    estimate = F.col("estimate")
    margin = F.col("_margin")
    return (
        df.withColumn(
            "_margin",
            student_t_critical_value(1 - confidence, degrees_of_freedom)
            * F.col("std_error"),
        )
        .withColumns({"ci_lower": estimate - margin, "ci_upper": estimate + margin})
        .drop("_margin")
    )


def f_survival(f: Column, numerator_dof: Column, denominator_dof: Column) -> Column:
    """Return the upper-tail probability of the F-distribution at ``f``."""
    beta_x = denominator_dof / (denominator_dof + numerator_dof * f)
    return _call_special_function(
        "Beta", "regularizedBeta", beta_x, denominator_dof / 2, numerator_dof / 2
    )


def chi_square_survival(x: Column, degrees_of_freedom: Column) -> Column:
    """Return the upper-tail probability of the chi-square distribution at ``x``."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", degrees_of_freedom / 2, x / 2
    )
