"""Water supply growth compared with population growth, per region."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.plans.regional.indicators import regional_features
from meterwell.plans.supply.sheets import supply_sheet_read


def _with_growth(region_years: DataFrame, value: str) -> DataFrame:
    """Add the year-over-year growth rate of ``value``; null if the previous year's value is missing, null or 0."""
    window = Window.partitionBy("region").orderBy("year")
    previous_value = F.when(
        F.lag("year").over(window) + 1 == F.col("year"), F.lag(value).over(window)
    )
    return region_years.withColumn(
        f"{value}_growth", F.try_divide(value, previous_value) - 1
    )


def supply_population_growth(
    spark: SparkSession, data_dir: str, scenario: int = 0
) -> DataFrame:
    """Compare yearly growth in actual supply and population per region; a positive gap means demand grew faster.

    If a sheet has multiple actual lines for a year, the last one is used, even if its demand is null.
    """
    actuals = supply_sheet_read(spark, data_dir).filter(F.col("kind") == "actual")
    demand = actuals.groupBy("region", "year").agg(
        F.max_by("demand", "line_no").alias("demand")
    )
    indicators = regional_features(spark, data_dir).filter(
        F.col("scenario") == scenario
    )
    population = indicators.select("region", "year", "population")
    return (
        _with_growth(demand, "demand")
        .join(_with_growth(population, "population"), ["region", "year"], "left")
        .select(
            "region",
            "year",
            "demand",
            "population",
            "demand_growth",
            "population_growth",
        )
        .withColumn("growth_gap", F.col("demand_growth") - F.col("population_growth"))
    )
