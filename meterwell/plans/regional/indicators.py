"""Yearly statistics and projections per region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.numeric import total
from meterwell.functions.parsing import parse_number
from meterwell.reporting import JobResult, report, observe_counts
from meterwell.sources.delimited import (
    SEMICOLON,
    Dialect,
    read_raw_table,
    write_result_csv,
)
from meterwell.sources.tables import INDICATORS, read_table


def sum_indicators(raw_indicators: DataFrame) -> DataFrame:
    """Sum the indicators per scenario, region and year, treating unparseable values as 0."""
    return (
        raw_indicators.filter(F.isnotnull("region") & F.isnotnull("year"))
        .groupBy("scenario", "region", "year")
        .agg(*(total(parse_number(name)).alias(name) for name in INDICATORS))
    )


def run_regional_features(
    spark: SparkSession,
    indicators_path: str,
    output_path: str,
    dialect: Dialect = SEMICOLON,
) -> JobResult:
    """Clean the raw regional statistics and write them as CSV."""
    raw_indicators = read_raw_table(
        spark, indicators_path, "region_indicators", dialect
    )
    features, observation = observe_counts(
        sum_indicators(raw_indicators), rows=F.lit(True)
    )
    return report(
        "regional features", write_result_csv(features, output_path), observation.get
    )


def regional_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned indicators per scenario, region and year."""
    return sum_indicators(read_table(spark, data_dir, "region_indicators"))
