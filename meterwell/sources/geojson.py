"""Readers for GeoJSON polygon features, partitioned by map layer into ``layer=<name>`` directories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.sources.json_lists import JsonList

_POLYGON = "array<array<array<double>>>"
_STRICT_JSON = {"allowSingleQuotes": "false"}
_FEATURES = JsonList(
    "features", lambda obj: obj.get("type") == "Feature" or "geometry" in obj
)


def read_feature_lines(
    spark: SparkSession, path: str, id_member: str = "id"
) -> DataFrame:
    """Read newline-delimited GeoJSON as ``feature_id``, ``layer``, ``file`` and ``feature_json``.

    These files are splittable, and a malformed line affects only its own feature.
    """
    lines = spark.read.schema("text string, layer string").text(path)
    text = F.ltrim("text", F.lit("\N{BYTE ORDER MARK}"))
    file = F.col("_metadata.file_path")
    return _with_feature_id(
        lines.select(text.alias("feature_json"), "layer", file.alias("file")), id_member
    )


def read_feature_collections(
    spark: SparkSession, path: str, id_member: str = "id"
) -> DataFrame:
    """Read ``FeatureCollection`` documents, whether a layer is paginated or stored in one file of any size.

    Complete features are recovered from corrupt or truncated documents; the rest is returned as unreadable features.
    """
    layer = F.url_decode(
        F.nullif(F.regexp_extract("file", r".*/layer=([^/]+)/", 1), F.lit(""))
    )
    features = _FEATURES.read(spark, path).select(
        layer.alias("layer"), "file", F.col("text").alias("feature_json")
    )
    return _with_feature_id(features, id_member)


def parse_features(features: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Parse ``feature_json`` and add the ``readable``, ``properties``, ``geometry_type`` and ``outline`` columns.

    ``readable`` indicates whether the text is a complete JSON object. The given properties are read as
    strings. ``outline`` lists the polygons of a Polygon or MultiPolygon, and is empty for anything else.
    """
    # The nesting depth of the coordinates depends on the geometry type, so they are parsed in a second step.
    schema = (
        f"properties struct<{', '.join(f'`{name}`: string' for name in properties)}>, "
        "geometry struct<type: string, coordinates: string>"
    )
    geometry_type = F.col("geometry.type")
    coordinates = F.col("geometry.coordinates")
    outline = F.when(
        geometry_type == "Polygon", F.array(F.from_json(coordinates, _POLYGON))
    ).when(
        geometry_type == "MultiPolygon", F.from_json(coordinates, f"array<{_POLYGON}>")
    )
    text = F.col("feature_json")
    # Wrap from_json in a generator so each feature is parsed only once, regardless of downstream filters.
    parsed = features.select(
        "*", F.inline(F.array(F.from_json(text, schema, _STRICT_JSON)))
    )
    return parsed.withColumns(
        {
            "readable": _is_json_object(text),
            "geometry_type": geometry_type,
            "outline": F.coalesce(F.array_compact(outline), F.array()),
        }
    ).drop("geometry")


def _is_json_object(text: Column) -> Column:
    return F.json_object_keys(text).isNotNull() & F.rtrim(
        text, F.lit(" \t\r\n")
    ).endswith("}")


def _with_feature_id(features: DataFrame, id_member: str) -> DataFrame:
    feature_id = F.get_json_object("feature_json", f"$.{id_member}").try_cast("bigint")
    return features.select(
        feature_id.alias("feature_id"), "layer", "file", "feature_json"
    )
