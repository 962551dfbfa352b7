"""Consumption per object and calendar year.

The table combines measures summed per object and year with attributes per object. Both support
partial aggregation, so an object with very many readings does not cause skew, and both can be
merged with the same aggregates of later readings, which is how incremental loads work.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.functions.numeric import total
from meterwell.operators.intervals import (
    DayCount,
    Grain,
    allocate_consumption,
    daily_rate,
    has_dates,
)
from meterwell.operators.partitioning import (
    SOURCE_PARTITION,
    repartition_by_keys_and_source,
    tasks_for_files,
)
from meterwell.plans.readings.rules import with_region
from meterwell.plans.scope import ANONYMISED_REGION, FIRST_DAY
from meterwell.reporting import JobResult, report, observe_counts
from meterwell.sources.delimited import (
    COMMA,
    Dialect,
    read_readings_export,
    write_result_csv,
)
from meterwell.sources.lookups import POSTCODE_LOOKUP
from meterwell.sources.tables import read_table

MEASURES = {"consumption_per_day": "double", "days": "bigint", "consumption": "double"}
ATTRIBUTES = {
    "estimated": "string",
    "postcode": "bigint",
    "city": "string",
    "object_type": "string",
    "region": "string",
}
COUNTS = ("new_readings", "null_dates", "unmapped_readings")


def is_valid_reading() -> Column:
    """Check that a reading has an object id, both dates and a region, regardless of its type or volume."""
    return F.isnotnull("object_id") & has_dates() & F.isnotnull("region")


def summed_measures() -> list[Column]:
    return [total(name).alias(name) for name in MEASURES]


def earliest_attributes() -> list[Column]:
    return [F.min(name).alias(name) for name in ATTRIBUTES]


def first_known_attributes() -> list[Column]:
    """Build aggregates for each attribute's first non-null ``value``, paired with its source ``reading_id``."""
    return [
        F.min(
            F.when(
                F.isnotnull(name), F.struct("reading_id", F.col(name).alias("value"))
            )
        ).alias(name)
        for name in ATTRIBUTES
    ]


def split_readings_by_year(
    valid_readings: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Split each reading into one row per ``year`` from 2010, with its daily rate and allocated days and volume."""
    allocations = allocate_consumption(
        valid_readings, Grain.YEAR, DayCount.PERIOD_END, FIRST_DAY, keep_empty
    )
    return allocations.withColumns(
        {"year": F.year("piece_start"), "consumption_per_day": daily_rate()}
    )


def with_attributes(yearly_totals: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join the object attributes onto the yearly totals."""
    # Every object has attributes. Unlike an inner join, a left join is optimised away when no attribute is selected.
    joined = yearly_totals.join(attributes, "object_id", "left")
    return joined.select(
        "object_id",
        "year",
        *MEASURES,
        *(F.col(name).value.alias(name) for name in ATTRIBUTES)
    )


def object_years(readings: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Return one row per object and year from 2010, with the object's first non-null attributes by ``reading_id``.

    Measures and attributes are computed in one pass. Readings not allocated to any year are grouped under a null year
    and contribute only their attributes. The per-object window processes at most one row per year.
    """
    num_partitions = tasks_for_files(readings)
    valid_readings = with_region(readings, postcodes, tasks=num_partitions).filter(
        is_valid_reading()
    )
    yearly_totals = (
        split_readings_by_year(
            repartition_by_keys_and_source(
                valid_readings, ["object_id"], num_partitions
            ),
            keep_empty=True,
        )
        .groupBy("object_id", SOURCE_PARTITION, "year")
        .agg(*summed_measures(), *first_known_attributes())
        .repartition(num_partitions, "object_id")
        .groupBy("object_id", "year")
        .agg(*summed_measures(), *earliest_attributes())
    )
    first_values = {
        name: F.min(name).over(Window.partitionBy("object_id")).value
        for name in ATTRIBUTES
    }
    return yearly_totals.withColumns(first_values).filter(F.isnotnull("year"))


def summarise_objects(
    readings: DataFrame, postcodes: DataFrame, num_partitions: int, is_skewed: bool
) -> DataFrame:
    """Return one row per object with its ``years`` and first non-null attributes, partitioned by object id.

    The readings are shuffled once, unless ``is_skewed`` indicates that an object has too many for one task. Each row
    also has the ``COUNTS`` of its readings. Where ``usable`` is false, only those counts are meaningful.
    """
    is_usable = F.col("usable")
    year = F.col("year")
    keys = ("object_id", "usable")
    flagged = with_region(readings, postcodes, "left", num_partitions).withColumns(
        {
            "usable": is_valid_reading(),
            "null_dates": F.isnull("start_date").cast("int")
            + F.isnull("end_date").cast("int"),
            "unmapped_readings": (has_dates() & F.isnull("region")).cast("int"),
        }
    )
    # Invalid readings are kept only to be counted: each yields a single row, under a salted key to avoid skew.
    salt = F.pmod(F.hash("reading_id"), F.lit(16 * num_partitions)).cast("string")
    placeholders = {
        "object_id": salt,
        "start_date": F.lit(FIRST_DAY),
        "end_date": F.lit(FIRST_DAY),
    }
    prepared = flagged.withColumns(
        {
            key: F.when(is_usable, F.col(key)).otherwise(value)
            for key, value in placeholders.items()
        }
    )
    is_last_allocation = year.isNull() | (year == F.year("end_date"))
    count_aggs = [F.sum(name).alias(name) for name in COUNTS]
    yearly_totals = (
        split_readings_by_year(
            (
                prepared
                if is_skewed
                else prepared.repartition(num_partitions, "object_id")
            ),
            keep_empty=True,
        )
        .withColumn("new_readings", is_last_allocation.cast("int"))
        .groupBy(*keys, year)
        .agg(*summed_measures(), *first_known_attributes(), *count_aggs)
    )
    years_array = F.collect_list(
        F.when(year.isNotNull(), F.struct(year, *MEASURES))
    ).alias("years")
    partitioned = (
        yearly_totals.repartition(num_partitions, "object_id")
        if is_skewed
        else yearly_totals
    )
    return partitioned.groupBy(*keys).agg(
        years_array, *earliest_attributes(), *count_aggs
    )


def run_yearly_consumption(
    spark: SparkSession,
    export_path: str,
    lookup_path: str,
    output_path: str,
    dialect: Dialect = COMMA,
    compression: str = "none",
) -> JobResult:
    """Build the object-year table from a full readings export and write it as CSV."""
    readings, observation = observe_counts(
        read_readings_export(spark, export_path, dialect),
        null_start_dates=F.isnull("start_date"),
        null_end_dates=F.isnull("end_date"),
    )
    result = write_result_csv(
        object_years(readings, POSTCODE_LOOKUP.load(spark, lookup_path)),
        output_path,
        compression,
    )
    return report("yearly consumption", result, observation.get)


def yearly_object_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumption per object and calendar year, with the object's region and attributes."""
    return object_years(
        read_table(spark, data_dir, "meter_readings"),
        read_table(spark, data_dir, "postcode_regions"),
    )


def is_anonymised() -> Column:
    return F.col("region") == ANONYMISED_REGION


def aggregate_region_years(object_years: DataFrame) -> DataFrame:
    """Aggregate an object-year table by region and year, excluding anonymised objects."""
    non_anonymised = object_years.filter(~is_anonymised())
    return non_anonymised.groupBy("region", "year").agg(
        F.count("*").alias("objects"), F.sum("consumption").alias("consumption")
    )


def region_year_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count and consumption per region and year, excluding anonymised objects."""
    return aggregate_region_years(yearly_object_consumption(spark, data_dir))


def anonymised_mean_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean yearly consumption of anonymised objects with the rest, to show the impact of excluding them."""

    def aggregate_group(anonymised: bool) -> Column:
        in_group = is_anonymised() == anonymised
        return F.struct(
            F.lit(anonymised).alias("anonymised"),
            F.count_if(in_group).alias("object_years"),
            total(F.when(in_group, F.col("consumption"))).alias("total_consumption"),
        )

    groups = yearly_object_consumption(spark, data_dir).agg(
        F.array(aggregate_group(True), aggregate_group(False)).alias("groups")
    )
    mean = F.try_divide("total_consumption", "object_years")
    return groups.select(F.inline("groups")).withColumn("mean_consumption", mean)
