"""Municipality and district boundaries, and the catalog of service regions used for maps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.geometry import area_and_centroid, project_outline
from meterwell.functions.parsing import parse_integer
from meterwell.operators.joins import join_summary
from meterwell.reporting import JobResult, report, quarantine_rows
from meterwell.scratch import checkpoint
from meterwell.sources.geojson import (
    parse_features,
    read_feature_collections,
    read_feature_lines,
)
from meterwell.sources.tables import read_table, write_table

# Maps our column names to the Dutch property names in the boundary files.
PROPERTIES = {
    "municipality": "gemeentenaam",
    "district_code": "wijkcode",
    "district_name": "wijknaam",
    "water": "water",
    "housing_stock": "woningvoorraad",
}

# The ``water`` value of land features, and the Dutch "borough" prefix on some district names.
LAND = "NEE"
BOROUGH_PREFIX = "Stadsdeel "


def parse_boundaries(features: DataFrame) -> DataFrame:
    """Parse feature properties and geometries into typed columns; properties missing from a layer are null."""
    parsed = parse_features(features, list(PROPERTIES.values()))
    flattened = parsed.withColumns(
        {
            name: F.col("properties")[property_name]
            for name, property_name in PROPERTIES.items()
        }
    )
    return flattened.withColumn("housing_stock", parse_integer("housing_stock")).drop(
        "properties"
    )


def describe_boundaries(boundaries: DataFrame) -> DataFrame:
    """Return each feature's properties with its polygon, ring and point counts."""
    rings = F.flatten("outline")
    parts = {"polygons": F.col("outline"), "rings": rings, "points": F.flatten(rings)}
    part_counts = (
        F.zeroifnull(F.array_size(part)).alias(name) for name, part in parts.items()
    )
    return boundaries.select(
        "feature_id", "layer", *PROPERTIES, "geometry_type", *part_counts
    )


def select_served_features(
    boundaries: DataFrame, service_regions: DataFrame
) -> DataFrame:
    """Select the land features of the service regions, with their ``region_name`` and ``outline``.

    Coverage is either the ``whole`` municipality, all of its ``districts``, or a ``single`` named district.
    """
    coverage = F.col("coverage")
    is_district = F.isnotnull("district_code")
    municipalities = service_regions.filter(coverage.isin("whole", "districts")).select(
        "municipality",
        (coverage == "districts").alias("is_district"),
        F.lit(True).alias("municipality_served"),
    )
    districts = service_regions.filter(coverage == "single").select(
        "municipality",
        F.col("region").alias("district_name"),
        F.lit(True).alias("district_served"),
    )
    region_name = F.when(is_district, F.col("district_name")).otherwise(
        F.col("municipality")
    )
    land_features = boundaries.filter(F.col("water") == LAND).withColumn(
        "is_district", is_district
    )
    for lookup, join_key in (
        (municipalities, "is_district"),
        (districts, "district_name"),
    ):
        land_features = join_summary(
            land_features,
            lookup.dropna().distinct(),
            ["municipality", join_key],
            "left",
            spread_by="feature_id",
        )
    return land_features.filter(
        F.col("municipality_served") | (is_district & F.col("district_served"))
    ).select(
        "feature_id",
        F.replace(region_name, F.lit(BOROUGH_PREFIX)).alias("region_name"),
        "housing_stock",
        "outline",
    )


def project_served_outlines(
    boundaries: DataFrame, service_regions: DataFrame
) -> DataFrame:
    """Return the features from :func:`select_served_features` with their ``projected`` geometry."""
    served_features = select_served_features(boundaries, service_regions)
    return served_features.withColumn("projected", project_outline("outline")).drop(
        "outline"
    )


def with_centroids(outlines: DataFrame) -> DataFrame:
    """Replace the ``projected`` geometry with its ``area``, ``centroid_x`` and ``centroid_y``."""
    return outlines.select("*", F.inline(F.array(area_and_centroid("projected")))).drop(
        "projected"
    )


def run_boundary_ingest(
    spark: SparkSession, boundaries_dir: str, output_dir: str, collections: bool = False
) -> JobResult:
    """Write the parseable boundary features to one typed table and quarantine the rest.

    ``boundaries_dir`` holds the GeoJSON files in the directories ``layer=municipalities`` and ``layer=districts``.
    """
    boundaries, counts = read_boundary_files(
        spark, boundaries_dir, output_dir, collections
    )
    return report(
        "boundary ingest",
        describe_boundaries(write_table(boundaries, f"{output_dir}/boundaries")),
        counts,
    )


def run_region_catalog(
    spark: SparkSession,
    data_dir: str,
    boundaries_dir: str,
    output_dir: str,
    collections: bool = False,
) -> JobResult:
    """Build the region catalog from boundary files and write the projected geometries alongside it for rendering."""
    boundaries, counts = read_boundary_files(
        spark, boundaries_dir, output_dir, collections
    )
    outlines = project_served_outlines(
        boundaries, read_table(spark, data_dir, "service_regions")
    )
    catalog = with_centroids(write_table(outlines, f"{output_dir}/outlines")).drop(
        "area"
    )
    return report(
        "region catalog", write_table(catalog, f"{output_dir}/catalog"), counts
    )


def read_boundary_files(
    spark: SparkSession, boundaries_dir: str, output_dir: str, collections: bool
) -> tuple[DataFrame, dict[str, int]]:
    """Read all layers from newline-delimited GeoJSON or feature collections, quarantining malformed features."""
    read_features = read_feature_collections if collections else read_feature_lines
    parsed = checkpoint(parse_boundaries(read_features(spark, boundaries_dir)))
    malformed = parsed.filter(~F.col("readable")).select(
        "layer", "file", "feature_json"
    )
    counts = {
        "unreadable_features": quarantine_rows(
            malformed, f"{output_dir}/unreadable_features"
        )
    }
    return parsed.filter("readable").drop("readable", "file", "feature_json"), counts


def read_stored_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the boundary table, keeping only the features that parse successfully."""
    return parse_boundaries(read_table(spark, data_dir, "boundary_features")).filter(
        "readable"
    )


def _load_projected_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_boundaries(spark, data_dir).select(
        "feature_id", project_outline("outline").alias("projected")
    )


def boundary_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties and the polygon, ring and point counts of all parseable boundary features."""
    return describe_boundaries(read_stored_boundaries(spark, data_dir))


def boundary_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per boundary vertex, in Web Mercator metres."""
    return (
        _load_projected_outlines(spark, data_dir)
        .select("feature_id", F.posexplode("projected").alias("polygon", "rings"))
        .select("feature_id", "polygon", F.posexplode("rings").alias("ring", "points"))
        .select(
            "feature_id", "polygon", "ring", F.posexplode("points").alias("point", "xy")
        )
        .select(
            "feature_id",
            *(
                (F.col(part) + 1).alias(f"{part}_no")
                for part in ("polygon", "ring", "point")
            ),
            "xy.*",
        )
    )


def boundary_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the projected area and area-weighted centroid of every boundary feature."""
    return with_centroids(_load_projected_outlines(spark, data_dir))


def region_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog of service regions: name, housing stock and centroid for label placement."""
    outlines = project_served_outlines(
        read_stored_boundaries(spark, data_dir),
        read_table(spark, data_dir, "service_regions"),
    )
    return with_centroids(outlines).drop("area")
