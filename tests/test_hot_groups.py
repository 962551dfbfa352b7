"""Tests that skew-aware operators match a plain window or aggregate while distributing hot keys across tasks."""

import math
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterwell.catalog import REPORTS
from meterwell.definitions import load_definition
from meterwell.operators import joins, ordering, profiling
from meterwell.operators.joins import join_with_lookup, join_null_safe
from meterwell.operators.quantiles import exact_quantiles, count_values
from meterwell.operators.splits import (
    split_by_time,
    split_ordered,
    split_random,
    with_expanding_folds,
)
from meterwell.plans.readings.profiles import measure_summary
from meterwell.sources.tables import create_literal_table
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about a third have the key ``hot`` and a third have a null key.

    Labels are sparse, so runs of nulls span block boundaries.
    """
    rng = random.Random(11)
    return [
        (
            row_id,
            rng.choice(["hot", None, f"key {rng.randrange(150)}"]),
            rng.choice([None, *range(20)]),
            rng.choice(
                [
                    None,
                    math.nan,
                    math.inf,
                    0.0,
                    0.0,
                    rng.gauss(0, 5),
                    rng.expovariate(0.01),
                ]
            ),
            f"label {row_id}" if rng.random() < 0.003 else None,
        )
        for row_id in range(3000)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return create_literal_table(
        spark, rows, "id bigint, key string, rank int, value double, label string"
    )


def max_partition_rows(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_with_position_matches_row_number(table, keys):
    order_by = [F.desc("rank"), "id"]
    window = Window.partitionBy(*keys)
    expected_df = table.withColumns(
        {
            "position": F.row_number().over(window.orderBy(*order_by)).cast("bigint"),
            "group_rows": F.count("*").over(window),
        }
    )
    assert_same_rows(ordering.with_position(table, order_by, keys), expected_df)


def test_sort_into_blocks_splits_hot_key_across_partitions(table):
    assert max_partition_rows(ordering.sort_into_blocks(table, ["key", "id"])) < 600


def test_find_hot_keys_returns_only_keys_above_skew_threshold(table, monkeypatch):
    assert collect_sorted_rows(joins.find_hot_keys(table, ["key"])) == [
        (None, 3),
        ("hot", 3),
    ]
    assert (
        collect_sorted_rows(joins.find_hot_keys(table.filter("id < 0"), ["key"])) == []
    )
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 2000)
    assert collect_sorted_rows(joins.find_hot_keys(table, ["key"])) == []


@pytest.mark.parametrize("min_hot_rows", [10, 10_000])
def test_running_aggregates_match_sequential_reference(
    table, rows, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", min_hot_rows)
    expected, state_by_key = {}, {}
    for row_id, key, rank, _, label in sorted(
        rows, key=lambda row: (row[2] is not None, row[2], row[0])
    ):
        count, max_id, last_label, _ = state_by_key.get(key, (None, None, None, None))
        expected[row_id] = (count, max_id, last_label)
        state_by_key[key] = (
            (count or 0) + 1,
            max(max_id or 0, row_id),
            label or last_label,
            row_id,
        )
    last_row_ids = {state[3] for state in state_by_key.values()}

    aggregates = {
        "count": ordering.count_before(),
        "highest": ordering.max_before("id"),
        "known": ordering.last_non_null_before("label"),
    }
    actual_df = ordering.with_running_aggregates(
        table, ["key"], ["rank", "id"], aggregates
    )
    assert collect_sorted_rows(actual_df, "id", *aggregates, "is_last") == [
        (n, *expected[n], n in last_row_ids) for n in range(len(rows))
    ]


@pytest.mark.parametrize(
    "name",
    [
        "object_reading_history",
        "overlap_reading_trace",
        "overlap_audit",
        "reading_gaps",
    ],
)
def test_reports_match_sql_with_skewed_object_id(spark, small_tables, tmp_path, name):
    readings, postcodes = (
        pq.read_table(f"{small_tables}/{table_name}.parquet").to_pylist()
        for table_name in ("meter_readings", "postcode_regions")
    )
    hot_key_readings = [
        {**reading, "reading_id": reading_id, "object_id": "hot"}
        for reading_id, reading in enumerate(2 * readings)
    ]
    data_dir = write_tables(
        tmp_path, meter_readings=readings + hot_key_readings, postcode_regions=postcodes
    )
    assert_same_rows(
        REPORTS[name](spark, data_dir), run_sql(load_definition(name), data_dir)
    )


def test_exact_quantiles_match_numpy(table, rows):
    probabilities = [0.0, 0.1, 0.5, 0.75, 1.0]
    actual = dict(
        exact_quantiles(
            count_values(table, ["key"], "value"), ["key"], probabilities
        ).collect()
    )
    values_by_key = {}
    for _, key, _, value, _ in rows:
        if value is not None and math.isfinite(value):
            values_by_key.setdefault(key, []).append(value)
    assert actual == {
        key: pytest.approx(np.quantile(values, probabilities))
        for key, values in values_by_key.items()
    }


def test_profiles_match_small_group_implementations(table):
    profile_args = (table, ["key"], "value")
    assert_same_rows(
        profiling.box_stats(*profile_args),
        profiling.small_group_box_stats(*profile_args),
    )
    assert_same_rows(
        profiling.distribution(*profile_args, 5),
        profiling.small_group_distribution(*profile_args, 5),
    )


def test_measure_summary_includes_measures_without_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        meter_readings=[{"reading_id": 1, "volume": math.nan}],
        hotels=[{"rooms": 4}],
    )
    actual = {
        measure: stats for measure, *stats in measure_summary(spark, data_dir).collect()
    }
    assert actual.pop("rooms") == [1, 4, None, 4, 4, 4, 4, 4]
    assert actual == {
        measure: [0, *[None] * 7]
        for measure in ("volume", "period_days", "avg_day", "beds")
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_is_salted(spark, table, how):
    lookup_df = create_literal_table(
        spark, [("hot", 1), ("key 3", 2)], "key string, region int"
    )
    joined_df = join_with_lookup(table, lookup_df, "key", how, spread_by="id")
    assert re.search(r"SortMergeJoin \[key#\d+, _salt", physical_plan(joined_df))
    assert max_partition_rows(joined_df) < 750
    assert_same_rows(joined_df, table.join(lookup_df, "key", how))


def test_small_lookup_is_broadcast(spark, table, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    lookup_df = create_literal_table(spark, [("hot", 1)], "key string, region int")
    assert "hashpartitioning" not in physical_plan(
        join_with_lookup(table, lookup_df, "key", spread_by="id")
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df = create_literal_table(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key string, x int"
    )
    right_df = create_literal_table(spark, [(None, 10), ("a", 20)], "key string, y int")
    assert collect_sorted_rows(join_null_safe(left_df, right_df, ["key"], "left")) == [
        (None, 1, 10),
        ("a", 2, 20),
        ("b", 3, None),
    ]


@pytest.mark.parametrize("size", [0, 5, 90, 101])
def test_expanding_folds_end_at_last_training_row(spark, size):
    train_size = size * 7 // 10
    fold_size = train_size // 6
    expected = [("train", None, 5)] * (train_size - 5 * fold_size)
    expected += [
        ("train", fold, 5 - fold) for fold in range(1, 6) for _ in range(fold_size)
    ]
    expected += [("test", None, 0)] * (size - train_size)
    folds_df = with_expanding_folds(
        split_ordered(spark.range(size), ["id"], Fraction(7, 10)), 5
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            folds_df, "id", "split", "validation_fold", "train_folds"
        )
    ] == expected


def test_random_split_depends_on_seed_not_partitioning(table, rows):
    def collect_test_rows(df, seed):
        return collect_sorted_rows(
            split_random(df, ["id"], Fraction(1, 5), seed, ["key"]).filter(
                "split = 'test'"
            ),
            "key",
            "id",
        )

    test_rows = collect_test_rows(table, 1)
    assert test_rows == collect_test_rows(
        table.repartition(5).sortWithinPartitions("value"), 1
    )
    assert test_rows != collect_test_rows(table, 2)
    for key in {row[1] for row in rows}:
        assert sum(row[0] == key for row in test_rows) == math.ceil(
            sum(row[1] == key for row in rows) / 5
        )


def test_time_split_bounds_are_inclusive(spark):
    split_df = spark.range(2010, 2015).withColumn(
        "split", split_by_time("id", {"a": (2011, 2012), "b": (2013, 2013)})
    )
    assert [label for _, label in collect_sorted_rows(split_df)] == [
        None,
        "a",
        "a",
        "b",
        None,
    ]
