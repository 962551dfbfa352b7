"""Tests that reading a large sheet or feature collection in parallel splits matches a single-task read."""

import json
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterwell.plans.regional.placement import run_listing_placement
from meterwell.plans.supply.accuracy import run_forecast_scoring
from meterwell.sources import json_lists
from meterwell.sources.geojson import read_feature_collections
from meterwell.sources.sheets import read_sheet_files
from tests.support import physical_plan, collect_sorted_rows, write_tables

# Synthetic property values that mimic the surrounding GeoJSON structure.
ADVERSARIAL_STRINGS = [
    '},{"type":"Feature","id":0,"geometry":null},{',
    "ends in a brace, {",
    '\\"]}\\',
    '"features": [',
    "Île d’Ærø 😀",
    {"type": "Feature", "geometry": None},
    [{"type": "Feature", "id": -1, "geometry": None}] * 3,
]


@pytest.fixture
def split_into(configure):
    return lambda size: configure(
        {
            "spark.sql.files.maxPartitionBytes": size,
            "spark.sql.files.openCostInBytes": 0,
        }
    )


def feature(number: int) -> dict:
    ring = [
        [number, step / 7] for step in range(2000 if number % 97 == 0 else number % 9)
    ]
    members = [
        ("type", "Feature"),
        ("id", number),
        (
            "properties",
            {"note": ADVERSARIAL_STRINGS[number % len(ADVERSARIAL_STRINGS)]},
        ),
    ]
    members.append(("geometry", {"type": "Polygon", "coordinates": [ring]}))
    return dict(random.Random(number).sample(members, len(members)))


def write_layer(folder: Path, text: str, filename: str = "map.json") -> str:
    (folder / "layer=land use").mkdir(exist_ok=True)
    (folder / "layer=land use" / filename).write_text(text, encoding="utf-8")
    return str(folder)


@pytest.mark.parametrize(
    ("split", "chunk", "indent"),
    [(2500, 10**6, None), (20_000, 700, 1), (10**8, 10**6, None)],
)
def test_parsed_features_are_independent_of_split_size(
    spark, tmp_path, split_into, monkeypatch, split, chunk, indent
):
    split_into(split)
    monkeypatch.setattr(json_lists, "CHUNK_CHARACTERS", chunk)
    features = list(map(feature, range(1, 301)))
    sample = {"sample": [feature(1000)]}
    collection = {
        "bbox": [0, 1],
        "before": sample,
        "features": features,
        "after": sample,
        "type": "FeatureCollection",
    }
    folder = write_layer(
        tmp_path,
        "\N{BYTE ORDER MARK}"
        + json.dumps(collection, indent=indent, ensure_ascii=False),
    )
    actual = collect_sorted_rows(
        read_feature_collections(spark, folder), "feature_id", "layer", "feature_json"
    )
    assert [(*row[:2], json.loads(row[2])) for row in actual] == [
        (feat["id"], "land use", feat) for feat in features
    ]


def test_nested_array_in_long_first_feature_is_not_parsed_as_collection(
    spark, tmp_path, split_into
):
    split_into(1000)
    first_feature = {
        "type": "Feature",
        "parts": ADVERSARIAL_STRINGS[-1],
        "note": "long " * 500,
        "geometry": {},
    }
    features_df = read_feature_collections(
        spark, write_layer(tmp_path, json.dumps({"features": [first_feature]}))
    )
    assert collect_sorted_rows(features_df, "feature_json") == [
        (json.dumps(first_feature),)
    ]


def test_single_file_is_split_evenly_across_partitions(spark, tmp_path, split_into):
    split_into(50_000)
    text = json.dumps(
        {"features": [feature(679 * number + 4) for number in range(5000)]}
    )
    features_df = read_feature_collections(spark, write_layer(tmp_path, text))
    partition_sizes = sorted(
        count
        for _, count in features_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(partition_sizes) == 5000
    full_splits = len(text) // 50_000
    expected_size = 5000 * 50_000 / len(text)
    assert full_splits > 20
    assert partition_sizes[-full_splits:] == pytest.approx(
        [expected_size] * full_splits, rel=0.05
    )


@pytest.mark.parametrize("split_bytes", [1500, 10**8])
def test_truncated_feature_does_not_affect_other_features(
    spark, tmp_path, split_into, split_bytes
):
    split_into(split_bytes)
    # Every other feature is deliberately truncated, each at a different offset.
    valid_json = json.dumps(
        {
            "type": "Feature",
            "properties": {"a": "b"},
            "geometry": {"coordinates": [[[1, 2]]]},
        }
    )
    prefixes = [valid_json[:length] for length in range(1, len(valid_json))]
    records = [
        text
        for number, prefix in enumerate(prefixes)
        for text in (prefix, json.dumps(feature(7 * number + 4)))
    ]
    features_df = read_feature_collections(
        spark, write_layer(tmp_path, f'{{"features": [{", ".join(records)}]}}')
    )
    assert sorted(
        text for (text,) in collect_sorted_rows(features_df, "feature_json")
    ) == sorted(text.strip(", ") for text in records)


def test_empty_collections_yield_no_rows_and_invalid_documents_are_reported(
    spark, tmp_path
):
    write_layer(
        tmp_path,
        '{"type": "FeatureCollection", "features": [ ], "crs": {"type": "name"}}\n',
        "empty.json",
    )
    features_df = read_feature_collections(
        spark, write_layer(tmp_path, '{"error": {"code": 500}}', "refused.json")
    )
    ((file, text),) = collect_sorted_rows(features_df, "file", "feature_json")
    assert (Path(file).name, text) == ("refused.json", None)


@pytest.mark.parametrize("split_bytes", [499, 500, 10**8])
def test_line_numbers_are_preserved_across_splits(
    spark, tmp_path, split_into, split_bytes
):
    split_into(split_bytes)
    rng = random.Random(3)
    sheets = {
        "Large": [
            rng.choice(["", "same", "é\rà", "x" * 1200, f";{number}"])
            for number in range(60)
        ]
        + ["end"],
        "Even": [f"{number:08}" for number in range(400)],
    }
    (tmp_path / "Large.csv").write_bytes("\n".join(sheets["Large"]).encode())
    (tmp_path / "Even").write_bytes(
        "".join(f"{line}\r\n" for line in sheets["Even"]).encode()
    )
    lines_df = read_sheet_files(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df) == sorted(
        (name, *line) for name, lines in sheets.items() for line in enumerate(lines, 1)
    )
    assert (lines_df.rdd.getNumPartitions() > 20) == (split_bytes < 1000)
    assert "Exchange hashpartitioning" not in physical_plan(lines_df)


def test_sheet_names_are_derived_from_file_or_folder_names(spark, tmp_path):
    for name in (
        "St. Anne 100%.csv",
        "North%2FSouth.csv",
        "sheet=a%3Db + c/part-0.txt",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("line")
    sheet_names = collect_sorted_rows(read_sheet_files(spark, str(tmp_path)), "sheet")
    assert sheet_names == [("North/South",), ("St. Anne 100%",), ("a=b + c",)]


def test_listing_placement_with_geojson_read_in_splits(spark, tmp_path, split_into):
    def make_town(number, name, min_x, water="NEE"):
        geometry = {
            "type": "Polygon",
            "coordinates": [
                [[min_x, 0], [min_x + 1, 0], [min_x + 1, 1], [min_x, 1], [min_x, 0]]
            ],
        }
        properties = {"gemeentenaam": name, "water": water}
        return {
            "type": "Feature",
            "id": number,
            "properties": properties,
            "geometry": geometry,
        }

    towns = [
        make_town(9, "West", 0),
        make_town(3, "West", 0),
        make_town(4, "East", 1),
        make_town(5, "East", 2, "JA"),
        make_town(6, "Far", 3),
    ]
    locations = [
        ("Quay", 0.5),
        ("Quay", 1.5),
        ("quay", 1.5),
        ("Quay", 2.5),
        (None, 3.5),
    ]
    listings = [
        {"listing_id": number, "neighbourhood": name, "longitude": x, "latitude": 0.5}
        for number, (name, x) in enumerate(locations)
    ]
    regions = [
        {"region": name, "municipality": name, "coverage": "whole"}
        for name in ("West", "East")
    ]
    regions[0]["neighbourhoods"] = ["Quay"]
    reviews = [
        {"listing_id": 1, "review_date": date(year, 1, 1)}
        for year in (2009, 2010, 2010)
    ]
    tables = write_tables(
        tmp_path / "in",
        rental_listings=listings,
        rental_reviews=reviews,
        service_regions=regions,
    )

    split_into(300)
    (tmp_path / "map").mkdir()
    folder = write_layer(tmp_path / "map", json.dumps({"features": towns}))
    job = run_listing_placement(spark, tables, folder, str(tmp_path / "out"))
    assert collect_sorted_rows(job.table) == [
        (0, 2, 3, "West", "West", "agree", 0),
        (1, 1, 4, "East", "West", "differ", 2),
        (2, 1, 4, "East", None, "map_only", 0),
        (3, 0, None, None, "West", "name_only", 0),
        (4, 0, None, None, None, "neither", 0),
    ]
    assert list(job.counts.values()) == [0, 1, 1, 1, 1, 1]


def test_forecast_scoring_keeps_last_duplicate_in_large_sheet(
    spark, small_tables, tmp_path, split_into
):
    split_into(50_000)
    forecast_lines = [f";prognose;2017;{forecast};1" for forecast in range(20_000)]
    (tmp_path / "New.csv").write_text(
        "\n".join(
            [";levering/rekening;2017;25000;0", *forecast_lines, ";prognose;2018;5;5"]
        )
    )
    job = run_forecast_scoring(
        spark, small_tables, str(tmp_path / "New.csv"), str(tmp_path / "out")
    )
    relative_error = pytest.approx(5001 / 25_000)
    assert collect_sorted_rows(job.table) == [
        (
            "HB",
            "New",
            2017,
            25_000,
            19_999,
            5001,
            relative_error,
            relative_error,
            None,
            None,
        ),
        ("ZB", "New", 2017, 0, 1, -1, None, None, None, None),
    ]
