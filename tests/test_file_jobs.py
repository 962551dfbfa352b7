"""Tests for jobs that read raw files. All file contents, including the malformed ones, are synthetic."""

import gzip
import json
import math
from calendar import monthrange
from datetime import date, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from meterwell import cli
from meterwell.catalog import REPORTS
from meterwell.plans.cleaning import run_cleaning
from meterwell.plans.flow.volumes import run_flow_ingest
from meterwell.plans.forecasts.demand import run_demand_forecast
from meterwell.plans.readings.allocation import conserving_allocation
from meterwell.plans.readings.incremental import LEDGER
from meterwell.plans.readings.ingest import run_readings_ingest
from meterwell.plans.readings.register import run_snapshot_cleaning
from meterwell.plans.readings.segments import run_segment_consumption
from meterwell.plans.readings.yearly import run_yearly_consumption
from meterwell.plans.regional.boundaries import run_boundary_ingest, run_region_catalog
from meterwell.plans.regional.indicators import run_regional_features
from meterwell.plans.regional.postcodes import run_postcode_import, run_postcode_lookup
from meterwell.plans.regional.rentals import run_neighbourhood_lookup
from meterwell.plans.supply.sheets import run_sheet_ingest
from meterwell.sources.lookups import POSTCODE_LOOKUP, DuplicateKeyError
from meterwell.sources.store import Store
from meterwell.sources.tables import (
    INDICATORS,
    create_literal_table,
    read_table,
    write_table,
)
from tests.support import collect_sorted_rows, write_tables

EXPORT = """\
,ID,OBJECT,FROM,TO,ESTIMATED,USE,POSTCODE,CITY,TYPE
0,1,house,2018-07-01,2019-07-01,N,365.0,1000.0," Town, ""old"" ",HHB
1,2,house,,2018-07-01,Y,100.0,1000,Town,HHB
2,3,works,2018-01-01,2018-01-11,,NaN,9999,,IND
3,4,shop,2018-01-01,2018-01-01,N,0,,Town,KZB
"""

LATER_READINGS = """\
4,5,barn,,,N,1,1000,,HHB
5,6,barn,2018-01-01,2018-01-02,N,1,7,,HHB
"""

LISTINGS = """\
id,neighbourhood,latitude,longitude,description
1,Quay,52,4,"two
lines"
2,Park,52,4,
3,quay,52,4,
4,Park,,4,
"""

REVIEWS = """\
listing_id,date
1,2015-01-01
1,2015-01-01
2,2015-01-03
1,2009-12-31
1,
3,2015-01-02
4,2015-01-02
9,2015-01-02
,2015-01-02
"""

REGIONS = [
    {
        "region": "North",
        "municipality": "Town",
        "coverage": "districts",
        "neighbourhoods": ["Quay"],
        "postcode_ranges": [
            {"start": 1000, "length": 2},
            {"start": 1000, "length": 1},
            None,
        ],
    },
    {
        "region": "South",
        "municipality": "Village",
        "coverage": "whole",
        "neighbourhoods": ["Quay", "Park", None],
        "postcode_ranges": [{"start": 1001, "length": 2}],
    },
]


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def make_reading(reading_id: int, start: date, end: date, volume: float) -> dict:
    period = {"start_date": start, "end_date": end}
    return {
        "reading_id": reading_id,
        **period,
        "volume": volume,
        "postcode": 1000,
        "object_type": "HHB",
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    readings = [
        make_reading(1, date(2018, 7, 1), date(2019, 7, 1), 365),
        make_reading(2, date(2012, 3, 11), date(2012, 3, 1), 10),
    ]
    postcodes = [{"postcode": 1000, "region": "North"}, {"postcode": 7}]
    folder = tmp_path_factory.mktemp("tables")
    return write_tables(
        folder,
        service_regions=REGIONS,
        meter_readings=readings,
        postcode_regions=postcodes,
    )


@pytest.fixture(scope="module")
def store_dir(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    run_postcode_import(spark, data_dir, f"{folder}/lookups")
    run_neighbourhood_lookup(spark, data_dir, f"{folder}/lookups")
    return folder


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_readings_ingest_maps_columns_by_position_and_partitions_by_status(
    spark, tmp_path, output
):
    job = run_readings_ingest(spark, write(tmp_path / "export.csv", EXPORT), output)
    assert job.counts == {"ok": 1, "no_date": 1, "out_of_scope": 1, "zero_volume": 1}
    assert collect_sorted_rows(
        job.table, "reading_id", "volume", "postcode", "city", "avg_day"
    ) == [
        (1, 365, 1000, ' Town, "old" ', 1),
        (2, 100, 1000, "Town", None),
        (3, None, 9999, None, None),
        (4, 0, None, "Town", None),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/status=ok"), "reading_id"
    ) == [(1,)]


def test_readings_ingest_fails_on_malformed_record(spark, tmp_path, output):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        run_readings_ingest(
            spark,
            write(tmp_path / "export.csv", EXPORT.replace("365.0", "lots")),
            output,
        )


def test_yearly_consumption_overwrites_previous_output(
    spark, tmp_path, store_dir, output
):
    write(Path(output, "part-stale.csv"), "left by an earlier run")
    export_path = write(tmp_path / "export.csv", EXPORT)
    job = run_yearly_consumption(
        spark, export_path, f"{store_dir}/lookups/postcodes", output
    )
    assert job.counts == {"null_start_dates": 1, "null_end_dates": 0}
    attributes = ("N", 1000, ' Town, "old" ', "HHB", "North")
    assert collect_sorted_rows(job.table) == [
        ("house", 2018, 1, 183, 183, *attributes),
        ("house", 2019, 1, 181, 181, *attributes),
    ]


@pytest.mark.parametrize("save", [write_table])
def test_overwrite_refuses_to_delete_unrelated_files(spark, tmp_path, save):
    notes_path = write(tmp_path / "notes.txt", "keep")
    for path in (notes_path, str(tmp_path)):
        with pytest.raises(FileExistsError):
            save(spark.range(1), path)
    assert Path(notes_path).read_text() == "keep"


def test_cleaning_reports_counts_and_skips_processed_readings(
    spark, tmp_path, store_dir
):
    write(tmp_path / "readings/export.csv", EXPORT)
    write(tmp_path / "listings/listings.csv", LISTINGS)
    with pytest.raises(AnalysisException, match="reviews"):
        run_cleaning(spark, str(tmp_path), store_dir)

    write(tmp_path / "reviews/reviews.csv", REVIEWS)
    write(tmp_path / "readings/later.csv", EXPORT + LATER_READINGS)
    assert dict(run_cleaning(spark, str(tmp_path), store_dir).table.collect()) == {
        "new_readings": 2,
        "null_dates": 2,
        "unmapped_readings": 1,
        "object_years": 2,
        "unmapped_listings": 1,
        "unmatched_reviews": 4,
        "counted_reviews": 3,
        "review_dates": 2,
        "review_regions": 2,
    }
    daily_reviews = collect_sorted_rows(
        spark.read.parquet(f"{store_dir}/reviews/daily_reviews")
    )
    review_counts = [(day.day, region, count) for day, region, count in daily_reviews]
    assert review_counts == [
        (1, "North", 2),
        (1, "South", 0),
        (3, "North", 0),
        (3, "South", 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{store_dir}/reviews/unmapped_neighbourhoods")
    ) == [("quay", 1)]
    unmatched = collect_sorted_rows(
        spark.read.parquet(f"{store_dir}/reviews/unmatched_reviews"),
        "listing_id",
        "reason",
    )
    assert unmatched == [
        (None, "no_listing"),
        (3, "no_region"),
        (4, "no_position"),
        (9, "no_listing"),
    ]


def test_postcode_lookup_accumulates_raw_mappings_and_rejects_conflicts(
    spark, tmp_path, data_dir, output
):
    first_run = run_postcode_lookup(spark, data_dir, output)
    assert first_run.counts == {"accepted_postcodes": 2, "rejected_claims": 2}
    assert collect_sorted_rows(
        first_run.table.filter("accepted"), "postcode", "claims"
    ) == [(1000, 2), (1002, 1)]

    new_regions = [
        {"region": "East", "postcode_ranges": [{"start": 1002, "length": 2}]}
    ]
    run_postcode_lookup(
        spark, write_tables(tmp_path / "more", service_regions=new_regions), output
    )
    assert collect_sorted_rows(POSTCODE_LOOKUP.load(spark, f"{output}/postcodes")) == [
        (1000, "North"),
        (1003, "East"),
    ]


def test_lookup_load_rejects_duplicate_keys(spark, output):
    POSTCODE_LOOKUP.save(
        create_literal_table(
            spark, [(1, "North"), (1, "South")], POSTCODE_LOOKUP.schema
        ),
        output,
    )
    with pytest.raises(DuplicateKeyError, match="postcode 1"):
        POSTCODE_LOOKUP.load(spark, output)


def test_allocation_rejects_readings_with_reversed_dates(spark, data_dir, output):
    assert collect_sorted_rows(
        conserving_allocation(spark, data_dir, output), "year", "consumption"
    ) == [(2018, 184), (2019, 181)]
    assert collect_sorted_rows(spark.read.parquet(output), "reading_id") == [(2,)]


def test_segment_consumption_reads_semicolon_delimited_segments(
    spark, tmp_path, data_dir, output
):
    segments_path = write(
        tmp_path / "segments.csv",
        "POSTCODE;BOROUGH;Segment\r\n1000;North, upper;Mega\r\n",
    )
    yearly_totals = [(2012, -11), (2018, 184), (2019, 182)]
    consumption_df = run_segment_consumption(
        spark, data_dir, segments_path, output
    ).table
    assert collect_sorted_rows(consumption_df) == [
        ("North, upper", "HB_Mega", *row) for row in yearly_totals
    ]


def test_snapshot_cleaning_counts_unparseable_dates(spark, tmp_path, output):
    lines = [
        ",".join("abcdefghi"),
        "a,,active,1,,2019-12-31,31-12-2019,,2015-06-07",
        "b,ENG,,1,5,,,,unknown",
    ]
    job = run_snapshot_cleaning(
        spark, write(tmp_path / "snapshot.csv", "\n".join(lines)), output
    )
    assert list(job.counts.values()) == [0, 1, 0, 1]
    dates = (date(2019, 12, 31), None, None, date(2015, 6, 7))
    assert collect_sorted_rows(job.table) == [
        ("a", None, "active", 1, 0, *dates, 2015, 6, 7)
    ]


def test_regional_features_sum_indicator_values(spark, tmp_path, output):
    header = ("region", "year", "scenario", *INDICATORS)
    rows = [
        header,
        ("North", 2015, 0, " 1.5", *["."] * 12),
        ("North", 2015, 0, *[2] * 13),
    ]
    path = write(
        tmp_path / "indicators.csv", "\n".join(";".join(map(str, row)) for row in rows)
    )
    assert collect_sorted_rows(run_regional_features(spark, path, output).table) == [
        (0, "North", 2015, 3.5, *[2] * 12)
    ]


def test_flow_ingest_partitions_samples_by_timestamp_validity(spark, tmp_path, output):
    text = "1|2020-01-01T00:00:00Z|5.5|valid\n1|2020-01-01T00:00:00Z|NaN|\n2|2020-02-30T00:00:00Z|-1|fault\n"
    job = run_flow_ingest(spark, write(tmp_path / "flow.txt", text), output)
    assert job.counts == {"samples": 3, "unreadable_times": 1}
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/time_valid=true"), "demand_m3"
    ) == [(None,), (5.5,)]


@pytest.mark.parametrize(
    ("year", "options"),
    [(2019, {}), (2020, {"last_training_year": 2019, "months_ahead": 12})],
)
def test_demand_forecast_reports_stations_with_insufficient_history(
    spark, tmp_path, output, year, options
):
    days = [date(2013, 1, 1) + timedelta(offset) for offset in range(7 * 365 + 1)]
    lines = [
        f"{station}|{day}T06:00:00Z|600|valid"
        for station, station_days in ((1, days), (2, days[-800:]))
        for day in station_days
    ]
    job = run_demand_forecast(
        spark, write(tmp_path / "flow.txt", "\n".join(lines)), output, **options
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output}/skipped_stations")) == [
        (2, "too_short")
    ]
    forecasts = collect_sorted_rows(job.table, "month_end", "forecast")
    assert [(month.year, month.month) for month, _ in forecasts] == [
        (year, month) for month in range(1, 13)
    ]
    # Without regressors the model cannot account for leap days, so expect non-leap-year volumes.
    non_leap_volumes = [10 * monthrange(2019, month)[1] for month in range(1, 13)]
    assert [value for _, value in forecasts] == pytest.approx(
        non_leap_volumes, rel=0.02
    )


def test_demand_forecast_reads_full_log_or_counts_excluded_samples(
    spark, tmp_path, output
):
    days = [date(2017, 1, 1) + timedelta(offset) for offset in range(5 * 365 + 32)]
    log_path = write(
        tmp_path / "flow.txt", "\n".join(f"1|{day}T06:00:00Z|600|valid" for day in days)
    )
    full_run = run_demand_forecast(spark, log_path, output, last_training_year=2021)
    assert full_run.counts == {"skipped_stations": 0, "samples_outside_period": 0}
    assert collect_sorted_rows(full_run.table, "month_end", "actual") == [
        (date(2022, 1, 31), 310)
    ]
    cutoff_run = run_demand_forecast(
        spark, log_path, output, last_training_year=2020, last_day=date(2022, 1, 1)
    )
    assert cutoff_run.counts["samples_outside_period"] == 31


def test_sheet_ingest_parses_files_line_by_line(spark, tmp_path, output):
    preamble = '\N{BYTE ORDER MARK}"Outlook; draft"\r\n\r\n;type;year\r\n'
    text = preamble + ';levering/rekening;2018.0;7;#REF!\r\n;"a;prog";2019\r\n'
    write(tmp_path / "sheets/North + East.csv", text)
    assert collect_sorted_rows(
        run_sheet_ingest(spark, str(tmp_path / "sheets"), output).table
    ) == [
        ("North + East", 4, "levering/rekening", "actual", 2018, 7, None, None),
        ("North + East", 5, "a;prog", "forecast", 2019, None, None, None),
    ]


@pytest.mark.parametrize("collections", [False, True])
def test_region_catalog_combines_both_boundary_layers(
    spark, tmp_path, data_dir, output, collections
):
    def make_feature(feature_id, **properties):
        square = {
            "type": "Polygon",
            "coordinates": [[[-1, -1], [1, -1], [1, 1], [-1, 1], [-1, -1]]],
        }
        return {
            "type": "Feature",
            "id": feature_id,
            "properties": {"water": "NEE", **properties},
            "geometry": square,
        }

    layers = {
        "municipalities": [
            make_feature(1, gemeentenaam="Village", woningvoorraad=40),
            make_feature(2, gemeentenaam="Town"),
        ],
        "districts": [
            make_feature(
                3, gemeentenaam="Town", wijkcode="W1", wijknaam="Stadsdeel North"
            ),
            make_feature(
                4, gemeentenaam="Town", wijkcode="W2", wijknaam="Lake", water="JA"
            ),
        ],
    }
    folder = tmp_path / "boundaries"
    for layer, features in layers.items():
        collection_json = json.dumps(
            {"type": "FeatureCollection", "features": features}, indent=1
        )
        write(
            folder / f"layer={layer}/good.json",
            collection_json if collections else "\n".join(map(json.dumps, features)),
        )
    write(folder / "layer=districts/cut.json", '{"features": [{"type": "Feat')

    job = run_boundary_ingest(spark, str(folder), output, collections)
    assert job.counts == {"unreadable_features": 1}
    point_counts = collect_sorted_rows(
        job.table, "feature_id", "district_code", "points"
    )
    assert point_counts == [(1, None, 5), (2, None, 5), (3, "W1", 5), (4, "W2", 5)]
    catalog_df = run_region_catalog(
        spark, data_dir, str(folder), output, collections
    ).table
    origin = pytest.approx(0, abs=1e-6)
    assert collect_sorted_rows(catalog_df) == [
        (1, "Village", 40, origin, origin),
        (3, "North", None, origin, origin),
    ]
    assert spark.read.parquet(f"{output}/outlines").count() == 2


def test_boundary_ingest_recovers_complete_features_and_reports_malformed_files(
    spark, tmp_path, output
):
    def make_feature_json(feature_id):
        return json.dumps(
            {
                "type": "Feature",
                "id": feature_id,
                "properties": {"water": "NEE"},
                "geometry": None,
            }
        )

    # These documents are deliberately truncated or corrupted.
    prefix = '{"type": "FeatureCollection", "features": ['
    folder = tmp_path / "boundaries/layer=districts"
    write(
        folder / "cut.json",
        f"{prefix}{make_feature_json(1)}, {make_feature_json(2)}, {make_feature_json(3)[:-5]}",
    )
    write(folder / "unclosed.json", f"{prefix}{make_feature_json(4)}")
    write(
        folder / "corrupt.json",
        f"{prefix}{make_feature_json(5).replace('null', '#')}, {make_feature_json(6)}]}}",
    )

    job = run_boundary_ingest(spark, str(folder.parent), output, collections=True)
    assert collect_sorted_rows(job.table, "feature_id") == [(1,), (2,), (4,), (6,)]
    malformed_df = spark.read.parquet(f"{output}/unreadable_features")
    assert [
        (Path(file).name, text)
        for file, text in collect_sorted_rows(malformed_df, "file", "feature_json")
    ] == [
        ("corrupt.json", make_feature_json(5).replace("null", "#")),
        ("cut.json", make_feature_json(3)[:-5].strip()),
        ("unclosed.json", None),
    ]


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_cli_lists_and_runs_reports(spark, command_line, data_dir, output, capsys):
    with pytest.raises(SystemExit):
        command_line("report", "--help")
    assert set(capsys.readouterr().out.split()) >= set(REPORTS)

    command_line(
        "report",
        "extreme_readings",
        data_dir,
        "--count",
        1,
        "--output",
        output,
        "--format",
        "csv",
    )
    assert collect_sorted_rows(
        spark.read.csv(output, header=True), "side", "reading_id"
    ) == [("highest", "1"), ("lowest", "2")]


def test_cli_writes_rejected_rows_alongside_output(
    spark, command_line, data_dir, output
):
    command_line("report", "conserving_allocation", data_dir, "--output", output)
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}_rejects"), "reading_id"
    ) == [(2,)]


def test_cli_runs_jobs(spark, command_line, tmp_path, output):
    export_path = write(tmp_path / "export.csv", EXPORT.replace(" Town, ", "Town\n"))
    command_line("ingest-readings", export_path, output, "--line-breaks")
    assert spark.read.parquet(output).count() == 4


def test_cli_runs_streams(spark, command_line, data_dir, output):
    write_table(read_table(spark, data_dir, "meter_readings"), f"{output}/inbox")
    command_line("stream", "readings", f"{output}/inbox", f"{output}/store", data_dir)
    assert collect_sorted_rows(
        Store(spark, f"{output}/store").read(LEDGER), "processed_id"
    ) == [(1,), (2,)]
