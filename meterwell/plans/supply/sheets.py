"""Yearly supply and prior forecasts, read from exported planning sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.parsing import parse_integer
from meterwell.reporting import JobResult, report, observe_counts
from meterwell.sources.sheets import extract_cells, read_sheet_files
from meterwell.sources.tables import read_table, write_table

# Zero-based positions of the cells to extract from each line.
CELL_POSITIONS = {
    "line_type": 1,
    "year": 2,
    "households": 3,
    "businesses": 4,
    "demand": 33,
}

# Exact label for actual supply, and the substring that identifies forecast labels.
ACTUAL_LABEL = "levering/rekening"
FORECAST_MARKER = "prog"


def parse_supply_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines that have a type and a four-digit year, which excludes preambles, headers and footers."""
    label = F.col("line_type")
    kind = (
        F.when(label == ACTUAL_LABEL, "actual")
        .when(label.contains(FORECAST_MARKER), "forecast")
        .otherwise("other")
    )
    numeric_columns = (
        parse_integer(name).alias(name)
        for name in ("year", "households", "businesses", "demand")
    )
    return (
        extract_cells(lines, "line_text", CELL_POSITIONS)
        .select("region", "line_no", label, kind.alias("kind"), *numeric_columns)
        .filter((label != "") & F.col("year").between(1000, 9999))
        .withColumn("year", F.col("year").try_cast("int"))
    )


def read_supply_lines(spark: SparkSession, sheets_path: str) -> DataFrame:
    """Read a directory of exported sheets, each named after its region, and apply :func:`parse_supply_lines`."""
    return parse_supply_lines(
        read_sheet_files(spark, sheets_path).withColumnRenamed("sheet", "region")
    )


def get_latest_class_volumes(lines: DataFrame) -> DataFrame:
    """Return the ``volume`` per region, kind, year and ``customer_class``, keeping the last of any duplicate lines."""
    latest = lines.groupBy("region", "kind", "year").agg(
        F.max_by("households", "line_no").alias("HB"),
        F.max_by("businesses", "line_no").alias("ZB"),
    )
    return latest.unpivot(
        ["region", "kind", "year"], ["HB", "ZB"], "customer_class", "volume"
    )


def class_supply(lines: DataFrame) -> DataFrame:
    """Sum ``actual`` supply and ``prior_forecast`` across all regions, per customer class and year."""
    volume = F.col("volume").cast("double")
    return (
        get_latest_class_volumes(lines)
        .groupBy("customer_class", "year")
        .agg(
            F.sum(F.when(F.col("kind") == "actual", volume)).alias("actual"),
            F.sum(F.when(F.col("kind") == "forecast", volume)).alias("prior_forecast"),
        )
    )


def run_sheet_ingest(
    spark: SparkSession, sheets_path: str, output_path: str
) -> JobResult:
    """Ingest the data lines from a directory of exported sheets, each named after its region, into a table."""
    lines = read_supply_lines(spark, sheets_path)
    observed_df, observation = observe_counts(
        lines, lines=F.lit(True), without_demand=F.isnull("demand")
    )
    return report(
        "sheet ingest", write_table(observed_df, output_path), observation.get
    )


def supply_sheet_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the yearly supply and forecast lines of every planning sheet."""
    return parse_supply_lines(read_table(spark, data_dir, "supply_sheets"))
