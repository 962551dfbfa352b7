"""Tests for late and missing readings: yearly restatements, unreported consumption estimates and coverage gaps."""

import math
import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from meterwell.operators.development import chain_ladder
from meterwell.plans.readings.audits import reading_gaps
from meterwell.plans.readings.lateness import (
    estimate_final_consumption,
    consumption_restatements,
    unreported_consumption,
)
from meterwell.plans.readings.yearly import yearly_object_consumption
from meterwell.sources.tables import create_literal_table, read_table
from tests.support import assert_same_rows, collect_sorted_rows, write_tables


def write_lateness_tables(folder, *readings):
    """Write input tables for a single region from (year, volume, export_date) readings."""
    common_fields = {"object_id": "a", "postcode": 1, "object_type": "HHB"}
    rows = [
        {
            "reading_id": reading_id,
            "start_date": date(year, 3, 1),
            "end_date": date(year, 3, 11),
            **common_fields,
        }
        | {"volume": volume, "exported_on": export_date}
        for reading_id, (year, volume, export_date) in enumerate(readings)
    ]
    return write_tables(
        folder,
        meter_readings=rows,
        postcode_regions=[{"postcode": 1, "region": "North"}],
    )


def test_chain_ladder_matches_reference_implementation(spark, like_a_cluster):
    rng = random.Random(0)
    cohorts = [(key, year) for key in ("a", "b", None) for year in range(8)]
    rows = [
        (key, year, 7 - year, rng.randint(0, 7 - year), rng.uniform(-3, 9))
        for key, year in cohorts * 3
    ]

    def sum_reported(key, years, age):
        return sum(
            row[4]
            for row in rows
            if row[0] == key and row[1] in years and row[3] <= age
        )

    def compute_factor(key, age):
        previous_total = sum_reported(key, range(8 - age), age - 1)
        return (
            sum_reported(key, range(8 - age), age) / previous_total
            if previous_total > 0
            else 1
        )

    increments_df = create_literal_table(
        spark, rows, "key string, year int, current_age int, age int, added double"
    )
    actual = {
        (row.key, row.year): row.expected
        for row in chain_ladder(increments_df, ["key"], "year").collect()
    }
    cumulative_factors = {
        (key, year): math.prod(compute_factor(key, age) for age in range(8 - year, 8))
        for key, year in cohorts
    }
    assert actual == pytest.approx(
        {
            (key, year): sum_reported(key, [year], 7) * cumulative_factors[key, year]
            for key, year in cohorts
        }
    )


def test_negative_correction_reduces_restated_yearly_total(spark, tmp_path):
    first_export = date(2016, 3, 31)
    second_export = date(2018, 6, 30)
    readings = [
        (2015, 100.0, first_export),
        (2015, 50.0, first_export),
        (2015, -30.0, second_export),
        (2016, 0.0, second_export),
    ]
    assert collect_sorted_rows(
        consumption_restatements(spark, write_lateness_tables(tmp_path, *readings))
    ) == [
        ("North", 2015, first_export, 2, 150.0, 150.0, 1.25),
        ("North", 2015, second_export, 1, -30.0, 120.0, 1.0),
        ("North", 2016, second_export, 1, 0.0, 0.0, None),
    ]


def test_restatements_reconcile_with_yearly_object_consumption(spark, small_tables):
    restated_df = (
        consumption_restatements(spark, small_tables)
        .groupBy("year")
        .agg(F.sum("added").alias("total"))
    )
    expected_df = (
        yearly_object_consumption(spark, small_tables)
        .groupBy("year")
        .agg(F.sum("consumption").alias("total"))
    )
    assert_same_rows(restated_df, expected_df)


def test_recent_year_estimate_includes_development_after_settlement_age(
    spark, tmp_path
):
    readings = [
        (2010, 100.0, date(2010, 3, 31)),
        (2010, 50.0, date(2017, 3, 31)),
        (2017, 40.0, date(2017, 3, 31)),
    ]
    assert collect_sorted_rows(
        unreported_consumption(spark, write_lateness_tables(tmp_path, *readings))
    ) == [
        ("HHB", 2010, 20, 150.0, 1.0, 150.0, 0.0),
        ("HHB", 2017, 1, 40.0, 1.5, 60.0, 20.0),
    ]


def test_year_end_estimate_approximates_final_reported_total(spark, sample_tables):
    readings_df, postcodes_df = (
        read_table(spark, sample_tables, name)
        for name in ("meter_readings", "postcode_regions")
    )
    year_end, latest = (
        estimate_final_consumption(df, postcodes_df, "object_type")
        .filter("year = 2015 AND object_type = 'HHB'")
        .first()
        for df in (readings_df.filter("exported_on <= '2015-12-31'"), readings_df)
    )
    assert year_end.reported < 0.8 * latest.reported
    assert year_end.expected == pytest.approx(latest.reported, rel=0.1)


def test_gap_detection_handles_overlapping_readings_and_skewed_keys(
    spark, tmp_path, like_a_cluster
):
    def to_date(offset):
        return date(2015, 1, 1) + timedelta(offset)

    periods = [
        ("a", 0, 50, 1.0),
        ("a", 10, 20, 1.0),
        ("a", 30, 60, 1.0),
        ("a", 60, 70, None),
        ("a", 78, 72, 1.0),
    ]
    periods += [
        ("a", 80, 90, 30.0),
        ("a", 80, 90, 70.0),
        ("a", 95, 99, math.nan),
        (None, 0, 1, 1.0),
        (None, 5, 6, 1.0),
    ]
    periods += [("busy", 3 * i, 3 * i + 2, 4.0) for i in range(200)]
    rows = [
        {
            "reading_id": i,
            "object_id": object_id,
            "start_date": to_date(start),
            "end_date": to_date(end),
            "volume": volume,
        }
        for i, (object_id, start, end, volume) in enumerate(periods)
    ]
    assert collect_sorted_rows(
        reading_gaps(spark, write_tables(tmp_path, meter_readings=rows))
    ) == [
        ("a", to_date(70), to_date(80), 10, 5, 30.0),
        ("a", to_date(90), to_date(95), 5, 7, None),
        *(
            ("busy", to_date(3 * i - 1), to_date(3 * i), 1, 10 + i, 2.0)
            for i in range(1, 200)
        ),
    ]
