"""Generate a dirty copy of the input tables with synthetic nulls, duplicates, skewed keys and edge-case values."""

import math
import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from meterwell.sources.tables import SCHEMAS
from tests.support import write_tables

NON_NULLABLE_COLUMNS = {
    "meter_readings": ("reading_id", "exported_on"),
    "postcode_regions": ("postcode",),
    "service_regions": ("region",),
    "object_snapshot": ("object_id",),
    "flow_samples": ("station_id",),
    "rental_listings": ("listing_id",),
    "region_indicators": ("scenario",),
    "supply_sheets": ("region", "line_no"),
    "boundary_features": ("feature_id", "layer"),
}
TABLES_ALLOWING_DUPLICATES = (
    "object_snapshot",
    "flow_samples",
    "weather_days",
    "rental_reviews",
    "hotels",
    "region_indicators",
)

# To simulate data skew, a third of each table's rows are assigned the same value in the given column.
SKEWED_COLUMNS = {
    "meter_readings": "object_id",
    "rental_reviews": "listing_id",
    "hotels": "region_code",
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    'say "so", then',
    "two\nlines",
    "a;b|c",
    "back\\slash",
    "Ångström",
    "#1",
    "null",
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, 0.0, -0.0, -250.0]
EDGE_CASE_DATES = [
    date(2012, 12, 31),
    date(2013, 1, 1),
    date(2016, 2, 29),
    date(2009, 12, 31),
    date(2015, 3, 31),
]
DATE_STRINGS = [
    "2015",
    "2015-1-5",
    "2015-02-30",
    " 2015-01-05",
    "2015-01-05 ",
    "2015-01-05\n",
    "2015-01-05T00:00",
]
TIMESTAMP_STRINGS = [
    "2015-01-05T24:00:00Z",
    "2015-01-05T10:00:60Z",
    "2015-01-05 10:00:00Z",
]
EXTREME_TIMESTAMPS = [
    "0001-01-01T00:00:00Z",
    "1582-10-10T12:00:00Z",
    "9999-12-31T23:59:59Z",
]
NUMERIC_STRINGS = ["1e3", "NaN", "+5", "5.", ".5", " -7 ", "\t7", "1,5", "1.5", "٣"]

EDGE_CASE_VALUES = {
    "meter_readings": {
        "city": EDGE_CASE_STRINGS,
        "estimated": EDGE_CASE_STRINGS,
        "volume": EDGE_CASE_NUMBERS,
        "start_date": EDGE_CASE_DATES,
        "end_date": EDGE_CASE_DATES,
    },
    "object_snapshot": {
        "status": EDGE_CASE_STRINGS,
        "yearly_volume": EDGE_CASE_NUMBERS,
        "type_since": DATE_STRINGS,
        "reference_end": DATE_STRINGS,
    },
    "flow_samples": {
        "data_status": EDGE_CASE_STRINGS,
        "demand_m3": EDGE_CASE_NUMBERS,
        "datetime_utc": [*DATE_STRINGS, *TIMESTAMP_STRINGS, *EXTREME_TIMESTAMPS],
    },
    "weather_days": {"weather_date": DATE_STRINGS, "temperature": NUMERIC_STRINGS},
    "region_indicators": {"unemployment": NUMERIC_STRINGS},
    "rental_listings": {
        "latitude": EDGE_CASE_NUMBERS,
        "neighbourhood": EDGE_CASE_STRINGS,
    },
    "supply_sheets": {
        "line_text": [
            ';"prog; ""new""";2019.9; 12 ;-3.7',
            '"a;b";levering/rekening;"2017";1234567890123456789;5',
            "; ;2015;1;1",
            ';"";2015;1;1',
            ";budget;999;1;1",
            ";budget;123456789012;1;1",
        ]
    },
    "boundary_features": {
        "feature_json": [
            "{}",
            "[]",
            "",
            '{"properties":{"water":"NEE"}',
            '{"properties":null,"geometry":{"type":"Point","coordinates":[4,52]}}',
            '{"geometry":{"coordinates":[[[4,52],[5,52],[5,90],[4,52]]],"type":"Polygon"}}',
            '{"geometry":{"type":"Polygon","coordinates":[[[4,52],[4,52],[4,52]]]}}',
            '{"geometry":{"type":"MultiPolygon","coordinates":[]}}',
            '{ "geometry": {"type": "Polygon",\n "coordinates": [[[4,52,1],[5,52,1],[5,53,1],[4,52,1]]]} }\n',
        ]
    },
}


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    tables = {}
    for name in SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        if skewed_column := SKEWED_COLUMNS.get(name):
            for row in rng.sample(rows, len(rows) // 3):
                row[skewed_column] = rows[0][skewed_column]
        for row in rows:
            for column in row:
                if (
                    column not in NON_NULLABLE_COLUMNS.get(name, ())
                    and rng.random() < 0.02
                ):
                    row[column] = None
        for column, values in EDGE_CASE_VALUES.get(name, {}).items():
            injected_values = values * (1 + len(rows) // 1000)
            for row, value in zip(
                rng.sample(rows, len(injected_values)), injected_values, strict=True
            ):
                row[column] = value
        tables[name] = rows + (
            rng.sample(rows, len(rows) // 20)
            if name in TABLES_ALLOWING_DUPLICATES
            else []
        )
        rng.shuffle(tables[name])
    return write_tables(output_dir, **tables)
