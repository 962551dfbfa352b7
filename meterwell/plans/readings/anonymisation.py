"""Anonymisation of readings for sharing: postcodes with few objects are masked, as they could identify customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators import partitioning
from meterwell.operators.joins import join_summary
from meterwell.reporting import report, observe_counts
from meterwell.scratch import scratch_path
from meterwell.sources.delimited import write_result_csv
from meterwell.sources.files import check_not_exists
from meterwell.sources.tables import read_table

MASKED_POSTCODE = 0


def mask_rare_postcodes(readings: DataFrame, min_objects: int) -> DataFrame:
    """Replace postcodes that have fewer than ``min_objects`` distinct objects with 0, and flag them as ``masked``.

    Null postcodes stay null. Reapplying this function to its output masks no further postcodes.
    """
    postcode = F.col("postcode")
    is_rare = F.isnotnull("_objects")
    object_counts = readings.groupBy(postcode).agg(
        F.count_distinct("object_id").alias("_objects")
    )
    rare_postcodes = object_counts.filter(
        (postcode != MASKED_POSTCODE) & (F.col("_objects") < min_objects)
    )
    joined = join_summary(
        readings, rare_postcodes, ["postcode"], "left", spread_by="reading_id"
    )
    anonymised_postcode = F.when(is_rare, MASKED_POSTCODE).otherwise(postcode)
    return joined.withColumns(
        {"postcode": anonymised_postcode, "masked": is_rare}
    ).drop("_objects")


def readings_anonymisation(
    spark: SparkSession,
    data_dir: str,
    export_path: str | None = None,
    min_objects: int = 60,
    compression: str | None = None,
) -> DataFrame:
    """Return all readings with rare postcodes masked, and write a shareable CSV export to ``export_path``.

    The export omits ``masked`` and is range-partitioned and sorted by id, so row order does not reveal which readings
    shared a postcode. The path must not exist yet and defaults to the shared scratch directory. ``compression``
    defaults to gzip if the estimated row count exceeds ``partitioning.ROWS_PER_TASK``, and to none otherwise.
    """
    export_path = export_path or scratch_path(spark, "export")
    check_not_exists(spark, export_path)
    readings = read_table(spark, data_dir, "meter_readings")
    anonymised = mask_rare_postcodes(readings, min_objects)
    row_count = partitioning.estimate_row_count(readings)
    compression = compression or (
        "gzip" if row_count > partitioning.ROWS_PER_TASK else "none"
    )
    sorted_by_id = partitioning.sort_by_range(anonymised, ["reading_id"], row_count)
    observed, observation = observe_counts(
        sorted_by_id, readings=F.lit(True), masked=F.col("masked")
    )
    report(
        "anonymised export",
        write_result_csv(observed.drop("masked"), export_path, compression),
        observation.get,
    )
    return anonymised
