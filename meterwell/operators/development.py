"""Estimate ultimate totals for partially reported periods using the chain-ladder method.

Reporting lag means a period's total keeps growing for some time after the period starts. Age-to-age development
factors are estimated from older periods, and newer periods are projected by applying their remaining factors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterwell.operators.joins import join_null_safe

# Offsetting amounts can leave a rounding error up to this size, which must not be used as a denominator.
ZERO_TOLERANCE = 1e-6


def chain_ladder(
    increments_df: DataFrame, keys: Sequence[str], period: str
) -> DataFrame:
    """Return one row per group and period with its ``age``, ``reported`` total to date and ``expected`` ultimate total.

    ``increments_df`` holds the amounts ``added`` at each ``age``, an integer up to the period's ``current_age``.
    A group's development factor at an age is the cumulative total of the periods that have reached it, divided by
    their total at the previous age; it defaults to 1 if the denominator is not positive. ``growth_ahead`` is the
    product of the remaining factors. Null keys form their own group.

    Per group, a task holds at most periods x ages rows, regardless of input size. ``increments_df`` is read twice.
    """
    age, reported = F.col("age"), F.col("reported")
    age_window = Window.partitionBy(*keys, period).orderBy(age)
    fill_end_age = F.coalesce(F.lead(age).over(age_window) - 1, "current_age")
    triangle_df = (
        increments_df.groupBy(*keys, period, "current_age", age)
        .agg(F.sum("added").alias("added"))
        .withColumns(
            {
                "reported": F.sum("added").over(age_window),
                "ages": F.sequence(age, fill_end_age),
            }
        )
        .select(
            *keys,
            period,
            "current_age",
            "added",
            reported,
            F.posexplode("ages").alias("waited", "age")
        )
    )
    previous_total = F.sum(
        reported - F.when(F.col("waited") == 0, F.col("added")).otherwise(0)
    )
    later_ages_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc(age))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factors_df = (
        triangle_df.groupBy(*keys, age)
        .agg(
            F.when(
                previous_total > ZERO_TOLERANCE,
                F.try_divide(F.sum(reported), previous_total),
            ).alias("factor")
        )
        .select(
            *keys,
            age,
            F.coalesce(F.product("factor").over(later_ages_window), F.lit(1.0)).alias(
                "growth_ahead"
            )
        )
    )
    latest_df = triangle_df.filter(age == F.col("current_age")).select(
        *keys, period, age, reported
    )
    return join_null_safe(latest_df, factors_df, [*keys, "age"]).withColumn(
        "expected", reported * F.col("growth_ahead")
    )
