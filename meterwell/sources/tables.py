"""Input table schemas and helpers for reading and writing tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterwell.sources.files import check_replaceable

# Annual statistics per region, in the column order of the indicator table.
INDICATORS = (
    "population",
    "total_households",
    "single_person_households",
    "households_wo_children",
    "high_income",
    "unemployment",
    "number_of_jobs",
    "places_to_eat",
    "rental_review_count",
    "hotel_nights",
    "built_1965_to_1975",
    "natural_gas_m3",
    "electricity_kwh",
)

SCHEMAS = {
    # Consumption of one object (a building) between two meter readings, in cubic metres.
    "meter_readings": (
        "reading_id bigint, object_id string, start_date date, end_date date, estimated string, volume double, "
        "postcode bigint, city string, object_type string, exported_on date"
    ),
    # The region and customer segment of each postcode.
    "postcode_regions": "postcode bigint, region string, segment string",
    # Service regions, with their join keys for other sources.
    "service_regions": (
        "region string, region_code string, municipality string, coverage string, modelled boolean, "
        "neighbourhoods array<string>, postcode_ranges array<struct<start: bigint, length: int>>"
    ),
    # A spreadsheet export of the object register, with dates stored as strings.
    "object_snapshot": (
        "object_id string, object_type string, status string, reading_count int, yearly_volume double, "
        "reference_date string, reference_start string, reference_end string, type_since string"
    ),
    # The hourly flow rate of each supply station, sampled every minute.
    "flow_samples": "station_id bigint, datetime_utc string, demand_m3 double, data_status string",
    # Daily weather, as strings with decimal commas.
    "weather_days": "weather_date string, sun_hours string, temperature string, rain_hours string",
    # Short-stay rentals and their reviews, used as a proxy for tourism.
    "rental_listings": "listing_id bigint, neighbourhood string, latitude double, longitude double, description string",
    "rental_reviews": "listing_id bigint, review_date date",
    "hotels": "hotel_id bigint, hotel_name string, region_code string, rooms int, beds int",
    # Statistics and forecasts per scenario, as unparsed strings.
    "region_indicators": "region string, year int, scenario int, "
    + ", ".join(f"{name} string" for name in INDICATORS),
    # One exported planning sheet per region, with one row per line.
    "supply_sheets": "region string, line_no int, line_text string",
    # One GeoJSON feature per municipality or district boundary.
    "boundary_features": "feature_id bigint, layer string, feature_json string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Overwrite the whole Parquet table at ``path`` and read it back. Compression defaults to the session's codec."""
    check_replaceable(df.sparkSession, path)
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as fitted coefficients, using Arrow to avoid a Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
