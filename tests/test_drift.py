"""Tests for reconciling a store against a full export. The corrections to readings are synthetic."""

from datetime import date

import pytest

from meterwell.cli import main
from meterwell.plans.readings.drift import find_drift, repair_store
from meterwell.plans.readings.incremental import (
    LEDGER,
    load_readings,
    read_stored_consumption,
)
from meterwell.plans.readings.yearly import object_years
from meterwell.sources import store as stores
from meterwell.sources.lookups import POSTCODE_LOOKUP
from meterwell.sources.store import Store
from meterwell.sources.tables import SCHEMAS, create_literal_table, read_table
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows
from tests.test_incremental import shuffled_scans

MONDAY = date(2020, 1, 6)
FRIDAY = date(2020, 1, 10)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "consumption"))


def readings(spark, *records):
    """Build a meter readings DataFrame from (reading_id, object_id, year, volume, postcode) tuples."""
    rows = [
        (
            reading_id,
            object_id,
            date(year, 3, 1),
            date(year, 3, 11),
            "N",
            volume,
            postcode,
            None,
            "HHB",
            MONDAY,
        )
        for reading_id, object_id, year, volume, postcode in records
    ]
    return create_literal_table(spark, rows, SCHEMAS["meter_readings"])


def make_postcode_lookup(spark, *regions):
    return create_literal_table(spark, enumerate(regions), POSTCODE_LOOKUP.schema)


def test_detects_corrected_deleted_late_and_relocated_readings(spark, store):
    unchanged = (1, "a", 2015, 10.0, 0)
    moved = (2, "moved", 2015, 10.0, 1)
    initial_df = readings(
        spark, unchanged, moved, (3, "a", 2016, 20.0, 0), (4, "gone", 2016, 30.0, 0)
    )
    load_readings(
        store, initial_df, make_postcode_lookup(spark, "North", "East"), MONDAY
    )
    export_df = readings(
        spark,
        unchanged,
        unchanged,
        moved,
        (3, "a", 2016, 25.0, 0),
        (5, "a", 2017, 40.0, 0),
    )
    assert collect_sorted_rows(
        find_drift(store, export_df, make_postcode_lookup(spark, "North", "West"))
    ) == [
        ("a", 2016, "changed", "consumption_per_day,consumption", 20.0, 25.0),
        ("a", 2017, "missing", None, None, 40.0),
        ("gone", 2016, "surplus", None, 30.0, None),
        ("moved", 2015, "changed", "region", 10.0, 10.0),
    ]
    assert (
        collect_sorted_rows(
            find_drift(store, readings(spark), make_postcode_lookup(spark)), "status"
        )
        == [("surplus",)] * 4
    )
    assert store.manifest().version == 1


@pytest.mark.usefixtures("like_a_cluster")
def test_incrementally_loaded_store_has_no_drift_and_is_not_shuffled(
    spark, small_tables, store, monkeypatch
):
    monkeypatch.setattr(stores, "MAX_BUCKET_ROWS", 1000)
    export_df, postcodes_df = (
        read_table(spark, small_tables, name)
        for name in ("meter_readings", "postcode_regions")
    )
    for batch_df in (export_df.filter("exported_on < '2017-01-01'"), export_df):
        load_readings(store, batch_df, postcodes_df, MONDAY)
    drift_df = find_drift(store, export_df, postcodes_df)
    assert shuffled_scans(physical_plan(drift_df)) == ["batch"]
    assert drift_df.collect() == []


def test_check_command_reports_all_rows_missing_from_empty_store(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("meterwell.cli.build_session", lambda: spark)
    export_path = str(tmp_path / "export")
    output_path = str(tmp_path / "drift")
    readings(spark, (1, "a", 2015, 10.0, 0)).selectExpr(
        "0 AS row_number", "*"
    ).write.csv(export_path, header=True)
    POSTCODE_LOOKUP.save(
        make_postcode_lookup(spark, "North"), str(tmp_path / "lookups" / "postcodes")
    )
    main(["check-store", export_path, str(tmp_path), output_path])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("a", 2015, "missing", None, None, 10.0)
    ]
    with pytest.raises(FileExistsError):
        main(["check-store", export_path, str(tmp_path), output_path])


def test_repair_fixes_detected_drift_in_one_version(spark, store, tmp_path):
    unchanged = (1, "a", 2015, 10.0, 0)
    moved = (2, "moved", 2015, 10.0, 1)
    deleted = (4, "gone", 2016, 30.0, 0)
    initial_df = readings(spark, unchanged, moved, (3, "a", 2016, 1e18, 0), deleted)
    load_readings(
        store, initial_df, make_postcode_lookup(spark, "North", "East"), MONDAY
    )
    export_df = readings(
        spark,
        unchanged,
        unchanged,
        moved,
        (3, "a", 2016, 2.5, 0),
        (5, "a", 2017, 40.0, 0),
    )
    postcodes_df = make_postcode_lookup(spark, "North", "West")
    log_path = str(tmp_path / "log")
    expected_drift = collect_sorted_rows(find_drift(store, export_df, postcodes_df))

    repair = repair_store(
        store, export_df, postcodes_df, FRIDAY, log_path, max_lost_share=0.25
    )
    assert repair.counts == {"missing": 1, "surplus": 1, "changed": 2}
    assert collect_sorted_rows(spark.read.parquet(log_path)) == expected_drift
    assert_same_rows(repair.table, object_years(export_df.distinct(), postcodes_df))
    assert collect_sorted_rows(store.read(LEDGER)) == [
        (1, MONDAY),
        (2, MONDAY),
        (3, MONDAY),
        (4, MONDAY),
        (5, FRIDAY),
    ]
    assert store.manifest().version == 2

    updated_df = load_readings(
        store, readings(spark, deleted, (6, "a", 2016, 5.0, 0)), postcodes_df, FRIDAY
    ).table
    assert collect_sorted_rows(
        updated_df.filter("year = 2016"), "object_id", "consumption"
    ) == [("a", 7.5)]


@pytest.mark.parametrize("delivered", [0, 2])
def test_repair_rejects_truncated_export_and_leaves_store_unchanged(
    spark, store, tmp_path, delivered
):
    records = [(i, str(i), 2015, 10.0, 0) for i in range(4)]
    postcodes_df = make_postcode_lookup(spark, "North")
    rows_before = collect_sorted_rows(
        load_readings(store, readings(spark, *records), postcodes_df, MONDAY).table
    )
    log_path = tmp_path / "log"
    with pytest.raises(ValueError, match=f"drop {4 - delivered} of 4"):
        repair_store(
            store,
            readings(spark, *records[:delivered]),
            postcodes_df,
            FRIDAY,
            str(log_path),
            max_lost_share=0.25,
        )
    assert (
        store.manifest().version,
        collect_sorted_rows(read_stored_consumption(store)),
    ) == (1, rows_before)
    assert collect_sorted_rows(spark.read.parquet(str(log_path)), "status") == [
        ("surplus",)
    ] * (4 - delivered)


def test_repair_command_populates_empty_store(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr("meterwell.cli.build_session", lambda: spark)
    export_path = str(tmp_path / "export")
    log_path = str(tmp_path / "log")
    readings(spark, (1, "a", 2015, 10.0, 0)).selectExpr(
        "0 AS row_number", "*"
    ).write.csv(export_path, header=True)
    POSTCODE_LOOKUP.save(
        make_postcode_lookup(spark, "North"), str(tmp_path / "lookups" / "postcodes")
    )
    main(
        [
            "repair-store",
            export_path,
            str(tmp_path),
            log_path,
            "--run-date",
            FRIDAY.isoformat(),
        ]
    )
    assert collect_sorted_rows(
        read_stored_consumption(store), "object_id", "consumption", "region"
    ) == [("a", 10.0, "North")]
    assert collect_sorted_rows(store.read(LEDGER)) == [(1, FRIDAY)]
    with pytest.raises(FileExistsError):
        main(["repair-store", export_path, str(tmp_path), log_path])
