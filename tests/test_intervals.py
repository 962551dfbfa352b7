import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from meterwell.operators.intervals import (
    DayCount,
    Grain,
    allocate_consumption,
    daily_totals,
    expand_ranges,
)
from meterwell.sources.tables import create_literal_table
from tests.support import physical_plan, collect_sorted_rows

SCHEMA = "name string, start_date date, end_date date, volume double"

READINGS = {
    "crosses a year": (date(2018, 7, 1), date(2019, 7, 1), 365),
    "starts 1 January": (date(2018, 1, 1), date(2018, 12, 31), 364),
    "starts 31 December": (date(2018, 12, 31), date(2019, 3, 1), 60),
    "ends 1 January": (date(2018, 6, 1), date(2019, 1, 1), 214),
    "starts too early": (date(2009, 7, 1), date(2012, 3, 1), 974),
    "zero length": (date(2018, 5, 5), date(2018, 5, 5), 10),
    "correction": (date(2018, 3, 1), date(2018, 3, 11), -10),
    "reversed": (date(2018, 3, 11), date(2018, 3, 1), 10),
    "reversed over New Year": (date(2019, 1, 2), date(2018, 12, 31), 2),
    "undated": (None, date(2018, 3, 1), 10),
}

# Expected volume per year for each day-count convention, in order: period end, inclusive, exact.
EXPECTED = {
    "crosses a year": (
        {2018: 183, 2019: 181},
        {2018: 184, 2019: 182},
        {2018: 184, 2019: 181},
    ),
    "starts 1 January": ({2018: 364}, {2018: 365}, {2018: 364}),
    "starts 31 December": ({2019: 59}, {2018: 1, 2019: 60}, {2018: 1, 2019: 59}),
    "ends 1 January": ({2018: 213, 2019: 0}, {2018: 214, 2019: 1}, {2018: 214}),
    "starts too early": (
        {2010: 364, 2011: 364, 2012: 60},
        {2010: 365, 2011: 365, 2012: 61},
        {2010: 365, 2011: 365, 2012: 60},
    ),
    "zero length": ({2018: None}, {2018: None}, {2018: 10}),
    "correction": ({2018: -10}, {2018: -11}, {2018: -10}),
    "reversed": ({2018: 10}, {2018: -11}, {}),
    "reversed over New Year": ({}, {2018: -1, 2019: -2}, {}),
    "undated": ({}, {}, {}),
}


def random_readings(count: int) -> list[tuple]:
    rng = random.Random(3)
    start_dates = [
        date(2015, 12, 1) + timedelta(rng.randrange(120)) for _ in range(count)
    ]
    return [
        (
            str(i),
            start,
            start + timedelta(rng.choice([0, 1, 30, 31, 366, 800, -40])),
            rng.uniform(-5, 50),
        )
        for i, start in enumerate(start_dates)
    ]


@pytest.mark.parametrize(("index", "day_count"), list(enumerate(DayCount)))
def test_yearly_allocation(spark, index, day_count):
    readings_df = create_literal_table(
        spark, [(name, *reading) for name, reading in READINGS.items()], SCHEMA
    )
    actual = {name: {} for name in READINGS}
    for row in allocate_consumption(
        readings_df, Grain.YEAR, day_count, since=date(2010, 1, 1)
    ).collect():
        actual[row.name][row.piece_start.year] = row.consumption
    assert actual == {name: volumes[index] for name, volumes in EXPECTED.items()}


def test_monthly_allocation(spark):
    rows = [
        ("plain", date(2018, 1, 15), date(2018, 3, 10), 54),
        ("month end", date(2018, 1, 31), date(2018, 2, 3), 3),
    ]
    allocated_df = allocate_consumption(
        create_literal_table(spark, rows, SCHEMA), Grain.MONTH, DayCount.PERIOD_END
    )
    assert collect_sorted_rows(
        allocated_df, "name", "piece_start", "piece_end", "consumption"
    ) == [
        ("month end", date(2018, 2, 1), date(2018, 2, 3), 2),
        ("plain", date(2018, 1, 15), date(2018, 1, 31), 16),
        ("plain", date(2018, 2, 1), date(2018, 2, 28), 27),
        ("plain", date(2018, 3, 1), date(2018, 3, 10), 9),
    ]


@pytest.mark.parametrize("grain", Grain)
def test_exact_allocation_conserves_volume_without_a_shuffle(spark, grain):
    rows = random_readings(200)
    allocated_df = allocate_consumption(
        create_literal_table(spark, rows, SCHEMA), grain, DayCount.EXACT
    )
    totals = dict(allocated_df.groupBy("name").sum("consumption").collect())
    assert totals == pytest.approx(
        {name: volume for name, start, end, volume in rows if end >= start}
    )
    assert "Exchange" not in physical_plan(allocated_df)


def test_extreme_rate_causes_no_precision_loss_on_other_days(spark):
    start, end = date(2012, 1, 1), date(2018, 12, 31)
    extreme_rates = {
        date(2012, 5, 1): 1e15,
        date(2013, 5, 1): -1e12,
        date(2014, 5, 1): 1e300,
    }
    rows = [
        ("a", start, end, 100 / 365),
        *(("a", day, day, rate) for day, rate in extreme_rates.items()),
    ]
    actual = daily_totals(
        create_literal_table(spark, rows, SCHEMA), ["name"], F.col("volume")
    ).collect()
    assert len(actual) == (end - start).days + 1
    assert all(row.total == extreme_rates.get(row.day, 0) + 100 / 365 for row in actual)


def test_daily_totals_match_brute_force_sum(spark):
    rows = [(name[-1], *rest) for name, *rest in random_readings(150)]
    since = date(2016, 1, 1)
    expected_active = Counter()
    expected_totals = defaultdict(float)
    for key, start, end, rate in rows:
        for offset in range(abs((end - start).days) + 1):
            if (day := min(start, end) + timedelta(offset)) >= since:
                expected_active[key, day] += 1
                expected_totals[key, day] += rate

    actual = daily_totals(
        create_literal_table(spark, rows, SCHEMA), ["name"], F.col("volume"), since
    ).collect()
    assert {(row.name, row.day): row.active for row in actual} == expected_active
    assert {(row.name, row.day): row.total for row in actual} == pytest.approx(
        expected_totals, abs=1e-9
    )


def test_ranges_expand_across_chunks(spark):
    rows = [
        ("a", 10, 7),
        ("b", 0, 3),
        ("c", 5, 0),
        ("d", 5, -2),
        ("e", None, 2),
        ("f", 5, None),
    ]
    ranges_df = create_literal_table(
        spark, rows, "name string, start bigint, length int"
    )
    expanded_df = expand_ranges(ranges_df, "start", "length", "n", chunk=3)
    assert collect_sorted_rows(expanded_df) == [("a", n) for n in range(10, 17)] + [
        ("b", n) for n in range(3)
    ]
