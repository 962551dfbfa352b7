"""Cleaning and profiling of the object register snapshot."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.numeric import finite_or_null
from meterwell.functions.parsing import parse_date
from meterwell.operators.profiling import box_stats, profile_completeness
from meterwell.plans.scope import FIRST_DAY
from meterwell.reporting import JobResult, report, observe_counts
from meterwell.sources.delimited import COMMA, Dialect, read_raw_table
from meterwell.sources.tables import read_table, write_table

# Object types excluded from the register analysis.
EXCLUDED_TYPES = ("ENG", "IND", "GZB")
DATE_COLUMNS = ("reference_date", "reference_start", "reference_end", "type_since")
LAST_TYPE_CHANGE = date(2020, 8, 31)


def _in_scope() -> Column:
    return F.isnull("object_type") | ~F.col("object_type").isin(*EXCLUDED_TYPES)


def _is_counted() -> Column:
    return _in_scope() & F.isnotnull("reading_count")


def clean_snapshot(snapshot: DataFrame) -> DataFrame:
    """Parse the dates and keep in-scope objects with a reading count and a ``type_since`` in the analysis period."""
    type_since = F.col("type_since")
    return (
        snapshot.filter(_is_counted())
        .withColumn("yearly_volume", F.zeroifnull(finite_or_null("yearly_volume")))
        .withColumns({name: parse_date(name) for name in DATE_COLUMNS})
        .filter(type_since.between(FIRST_DAY, LAST_TYPE_CHANGE))
        .withColumns(
            {
                "since_year": F.year(type_since),
                "since_month": F.month(type_since),
                "since_day": F.dayofmonth(type_since),
            }
        )
    )


def run_snapshot_cleaning(
    spark: SparkSession, snapshot_path: str, output_path: str, dialect: Dialect = COMMA
) -> JobResult:
    """Clean a CSV export of the register, write it as Parquet and count the unparseable dates."""
    parse_failures = {
        f"unreadable_{name}": F.isnotnull(name) & parse_date(name).isNull()
        for name in DATE_COLUMNS
    }
    snapshot, observation = observe_counts(
        read_raw_table(spark, snapshot_path, "object_snapshot", dialect),
        **parse_failures,
    )
    return report(
        "snapshot cleaning",
        write_table(clean_snapshot(snapshot), output_path),
        observation.get,
    )


def snapshot_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned object register."""
    return clean_snapshot(read_table(spark, data_dir, "object_snapshot"))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the register's completeness before and after dropping objects without a reading count."""
    stages = {"in_scope": _in_scope(), "counted": _is_counted()}
    return profile_completeness(
        read_table(spark, data_dir, "object_snapshot"),
        ["reading_count", "yearly_volume"],
        stages,
    )


def snapshot_volume_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of yearly volume by the month of ``type_since``; month 0 covers all months."""
    month_with_overall = F.explode(F.array("since_month", F.lit(0))).alias(
        "since_month"
    )
    volumes = snapshot_cleaning(spark, data_dir).select(
        month_with_overall, "yearly_volume"
    )
    return box_stats(volumes, ["since_month"], "yearly_volume")
