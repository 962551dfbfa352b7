"""Ingestion of the raw readings export into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.numeric import finite_or_null
from meterwell.operators.intervals import daily_rate, has_dates, period_days
from meterwell.operators.partitioning import scan_partitions_sized_for
from meterwell.plans.scope import OBJECT_TYPES
from meterwell.reporting import JobResult, report, observe_counts
from meterwell.sources.delimited import COMMA, Dialect, read_readings_export
from meterwell.sources.tables import read_table, write_table

STATUSES = ("ok", "no_date", "out_of_scope", "zero_volume")


def classify_readings(readings: DataFrame) -> DataFrame:
    """Add ``period_days``, ``avg_day`` and ``status`` (``ok`` or the exclusion reason) to each reading."""
    status = (
        F.when(~has_dates(), "no_date")
        .when(
            ~F.col("object_type").isin(*OBJECT_TYPES).eqNullSafe(True), "out_of_scope"
        )
        .when(F.col("volume") == 0, "zero_volume")
        .otherwise("ok")
    )
    return readings.withColumns(
        {
            "volume": finite_or_null("volume"),
            "period_days": period_days(),
            "avg_day": daily_rate(),
            "status": status,
        }
    )


def run_readings_ingest(
    spark: SparkSession, export_path: str, output_path: str, dialect: Dialect = COMMA
) -> JobResult:
    """Write a readings export to Parquet, partitioned by status.

    The ``status=ok`` partition holds the usable readings and the others hold the rejected rows, so the export is
    parsed only once. Each task sorts its rows by status, so the number of tasks scales with the export size.
    """
    classified = classify_readings(read_readings_export(spark, export_path, dialect))
    observed, observation = observe_counts(
        classified, **{status: F.col("status") == status for status in STATUSES}
    )
    with scan_partitions_sized_for(classified):
        stored = write_table(observed, output_path, partition_by="status")
    return report("readings ingest", stored, observation.get)


def classified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading with its period length, daily rate and exclusion reason, if any."""
    return classify_readings(
        read_table(spark, data_dir, "meter_readings").drop("exported_on")
    )
