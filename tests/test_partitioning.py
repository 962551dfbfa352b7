"""Tests that partition counts scale with input size and that jobs avoid unnecessary shuffles."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterwell.catalog import REPORTS
from meterwell.definitions import load_definition
from meterwell.operators import joins, partitioning
from meterwell.operators.joins import KeyedBatch
from meterwell.operators.ordering import with_position
from meterwell.plans.readings.drift import find_drift, repair_store
from meterwell.plans.readings.incremental import LEDGER, load_readings, reset_ledger
from meterwell.plans.readings.ingest import classified_readings, run_readings_ingest
from meterwell.plans.readings.region_totals import refresh_region_totals
from meterwell.sources.buckets import Bucketing
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    measure_shuffle_write,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write a skewed dataset: 400 objects with five readings each and one object with 1000."""
    readings = [
        {
            "reading_id": i,
            "object_id": f"house {i // 5}" if i < 2000 else "works",
            "start_date": date(2012 + i % 5, 3, 1 + i // 5 % 28),
            "end_date": date(2013 + i % 5, 3, 1 + i // 5 % 28),
            "estimated": "NY"[i % 2],
            "volume": float(i),
            "postcode": 1000 + i // 5 % 2,
            "object_type": "HHB",
        }
        for i in range(3000)
    ]
    postcodes = [
        {"postcode": 1000, "region": "North"},
        {"postcode": 1001, "region": "South"},
    ]
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        meter_readings=readings,
        postcode_regions=postcodes,
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 200)


def shuffle_partition_counts(df) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*?, (\d+)\), ", physical_plan(df)
        )
    ]


def read_inputs(spark, data_dir) -> list:
    return [
        read_table(spark, data_dir, name)
        for name in ("meter_readings", "postcode_regions")
    ]


def test_prefilter_drops_most_unmatched_rows_before_shuffle(spark, like_a_cluster):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS key")
    expected_df = df.filter("id % 10 = 0")
    batch = KeyedBatch.of(expected_df.select("key"), ["key"])
    candidates_df = batch.likely_in(df)
    assert shuffle_partition_counts(candidates_df) == []
    assert 2000 <= candidates_df.count() < 3000
    assert_same_rows(batch.sift(df).select(df.columns), expected_df)


def test_drift_check_shuffles_readings_once(spark, data_dir, tmp_path, monkeypatch):
    original_of, shuffle_counts = KeyedBatch.of, []

    def record_shuffle_count(df, keys, **aggregates):
        if "object_id" in keys:
            shuffle_counts.append(len(shuffle_partition_counts(df)))
        return original_of(df, keys, **aggregates)

    monkeypatch.setattr(KeyedBatch, "of", record_shuffle_count)
    assert (
        find_drift(Store(spark, str(tmp_path)), *read_inputs(spark, data_dir)).count()
        == 401 * 6
    )
    assert shuffle_counts == [1]


def test_settlement_scales_partitions_with_input_size_and_handles_skew(
    spark, data_dir, small_tasks
):
    actual_df = REPORTS["estimated_reading_settlement"](spark, data_dir)
    assert min(shuffle_partition_counts(actual_df)[:2]) >= 3000 / 200
    assert_same_rows(
        actual_df, run_sql(load_definition("estimated_reading_settlement"), data_dir)
    )


@pytest.fixture
def store(spark, tmp_path, monkeypatch):
    """Return a store that fails if writing sums or attributes requires an extra shuffle."""
    original_write = Bucketing.write

    def write_with_shuffle_check(self, df, *args):
        assert "object_id" not in self.columns or "Exchange" not in physical_plan(df)
        original_write(self, df, *args)

    monkeypatch.setattr(Bucketing, "write", write_with_shuffle_check)
    return Store(spark, str(tmp_path / "store"))


def test_region_totals_refresh_after_bucketed_loads(spark, data_dir, tmp_path, store):
    (readings_df, postcodes_df), totals_store = read_inputs(spark, data_dir), Store(
        spark, str(tmp_path / "totals")
    )
    for export_df in (readings_df.filter("reading_id % 2 = 0"), readings_df):
        load_readings(store, export_df, postcodes_df, date(2020, 1, 6))
        actual_df = refresh_region_totals(totals_store, store).table
    assert_same_rows(
        actual_df, run_sql(load_definition("region_year_consumption"), data_dir)
    )


def test_row_numbering_evaluates_large_input_once(spark, small_tasks):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def negate(value):
        udf_calls.add(1)
        return -value

    numbered_df = with_position(
        spark.range(1000).select(negate("id").alias("key")), ["key"], expected_rows=1000
    )
    assert (
        numbered_df.filter("position = key + 1000").count() == udf_calls.value == 1000
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 2000])
def test_key_filter_avoids_shuffling_most_matching_rows(
    spark, like_a_cluster, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    payload = F.concat(
        *(
            F.sha2(F.concat(F.col("id").cast("string"), F.lit(suffix)), 512)
            for suffix in "abcd"
        )
    )
    df = spark.range(20_000).select(
        F.expr("xxhash64(id div 2) AS key"), payload.alias("text")
    )
    expected_df = df.filter("key % 2 = 0")
    batch = KeyedBatch.of(expected_df.select("key"), ["key"])
    results = []
    _, shuffled_bytes = measure_shuffle_write(
        spark, lambda: results.append(batch.sift(df).toArrow())
    )
    assert_same_rows(*results, expected_df)
    assert 0 < shuffled_bytes < results[0].nbytes / 3


def test_reload_shuffles_each_id_and_reading_once(spark, data_dir, store):
    load_readings(store, *read_inputs(spark, data_dir), date(2020, 1, 6))
    reset_ledger(spark, store.root)
    shuffled_rows, _ = measure_shuffle_write(
        spark,
        lambda: load_readings(store, *read_inputs(spark, data_dir), date(2020, 1, 7)),
    )
    assert shuffled_rows == 2 * 3000
    assert collect_sorted_rows(store.read(LEDGER)) == [
        (i, date(2020, 1, 7)) for i in range(3000)
    ]


def test_repair_shuffles_each_id_and_reading_once(spark, data_dir, tmp_path, store):
    (readings_df, postcodes_df), load_date, repair_date = (
        read_inputs(spark, data_dir),
        date(2020, 1, 6),
        date(2020, 1, 7),
    )
    load_readings(
        store, readings_df.filter("reading_id < 1000"), postcodes_df, load_date
    )
    shuffled_rows, _ = measure_shuffle_write(
        spark,
        lambda: repair_store(
            store, readings_df, postcodes_df, repair_date, str(tmp_path / "log")
        ),
    )
    assert 2 * 3000 <= shuffled_rows < 3 * 3000
    assert collect_sorted_rows(store.read(LEDGER)) == [
        (i, load_date if i < 1000 else repair_date) for i in range(3000)
    ]
