import math
from itertools import product

import numpy as np
import pytest
from numpy.testing import assert_allclose

from meterwell.operators.bootstrap import bootstrap_trend_bands
from meterwell.operators.series import Series
from meterwell.sources.tables import create_literal_table
from tests.support import to_sorted_pandas, physical_plan, collect_sorted_rows

SERIES = Series(("key",), "year", "value")
SCHEMA = "key int, year int, value double"


def predict_resampled_trends(
    years: np.ndarray, values: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Fit a linear trend to each resample (a row of `indices`) and predict every year, skipping degenerate resamples."""
    indices = indices[np.ptp(indices, axis=1) > 0]
    x, y = years[indices], values[indices]
    mean_x = x.mean(axis=1, keepdims=True)
    mean_y = y.mean(axis=1, keepdims=True)
    slopes = ((x - mean_x) * (y - mean_y)).sum(axis=1, keepdims=True) / (
        (x - mean_x) ** 2
    ).sum(axis=1, keepdims=True)
    return mean_y + slopes * (years - mean_x)


def test_bands_cover_about_95_percent_of_resampled_trends(result, sample_tables):
    keys = ["measure", "customer_class", "region"]
    rng = np.random.default_rng(0)
    bands = result("trend_confidence_bands", sample_tables, *keys, "year")
    within_tolerance = {"share": [], "volume": []}
    for (measure, *_), rows in bands.groupby(keys):
        years = rows.year.to_numpy(float)
        values = rows.observed.to_numpy()
        n = len(rows)
        assert_allclose(
            rows.fitted,
            predict_resampled_trends(years, values, np.arange(n)[None])[0],
            rtol=1e-9,
        )
        indices = (
            np.array(list(product(range(n), repeat=n)))
            if n <= 6
            else rng.integers(0, n, (50_000, n))
        )
        predictions = predict_resampled_trends(years, values, indices)
        for excess in (
            rows.ci_lower.to_numpy() - predictions,
            predictions - rows.ci_upper.to_numpy(),
        ):
            within_tolerance[measure].extend(
                ((excess > 1e-6).mean(axis=0) <= 0.05)
                & ((excess > -1e-6).mean(axis=0) >= 0.01)
            )
    assert min(map(np.mean, within_tolerance.values())) >= 0.98

    targets = result("class_targets", sample_tables, *keys[1:], "year")
    shares = result("metered_share_trend", sample_tables, "customer_class", "year")
    observed = [
        *shares.share[shares.year <= 2018].dropna(),
        *targets.volume[targets.year.between(2011, 2018)],
    ]
    assert_allclose(bands.observed, observed)


def test_bands_approximate_closed_form_interval_for_long_series(spark):
    years = np.arange(300)
    values = 5 + 0.1 * years + np.random.default_rng(1).normal(size=300)
    df = create_literal_table(
        spark,
        [(1, *point) for point in zip(years.tolist(), values, strict=True)],
        SCHEMA,
    )
    bands = to_sorted_pandas(
        bootstrap_trend_bands(df, SERIES, resamples=2000, confidence=0.9), "year"
    )
    residual_std = (values - bands.fitted).std(ddof=2)
    margin = (
        1.645
        * residual_std
        * np.sqrt((1 + (years - years.mean()) ** 2 / years.var()) / 300)
    )
    assert_allclose(
        [bands.fitted - bands.ci_lower, bands.ci_upper - bands.fitted],
        [margin, margin],
        rtol=0.15,
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_bands_depend_on_seed_but_not_on_row_order_or_partitioning(spark, configure):
    rows = [
        (key, year, math.sin(key * year))
        for key in range(1, 9)
        for year in range(2010, 2018)
    ]
    bands_df = bootstrap_trend_bands(
        create_literal_table(spark, rows, SCHEMA), SERIES, 200, seed=1
    )
    assert "Python" not in physical_plan(bands_df)
    expected = collect_sorted_rows(bands_df)
    configure({"spark.sql.shuffle.partitions": "3"})
    reordered_df = create_literal_table(spark, rows[::-1], SCHEMA).repartition(5)
    assert (
        collect_sorted_rows(bootstrap_trend_bands(reordered_df, SERIES, 200, seed=1))
        == expected
        != collect_sorted_rows(bootstrap_trend_bands(reordered_df, SERIES, 200))
    )


def test_bands_have_zero_width_for_two_points_and_skip_shorter_series(spark):
    rows = [(None, 2011, 1.0), (None, 2012, math.nan), (None, 2015, 3.0)]
    rows += [(2, 2011, 1.0), (2, 2012, None), (2, None, 1.0)]
    actual = collect_sorted_rows(
        bootstrap_trend_bands(create_literal_table(spark, rows, SCHEMA), SERIES)
    )
    assert actual == [(None, 2011, *[1.0] * 4), (None, 2015, *[3.0] * 4)]
