"""Check that approximate quartiles and distinct counts stay within their error bounds."""

from bisect import bisect_left, bisect_right

from meterwell.operators.quantiles import QUARTILES
from tests.support import run_sql

SORTED_RATES = """
SELECT object_type, year(end_date) AS year, list_sort(list(volume / (end_date - start_date))) AS rates
FROM meter_readings
WHERE object_type IS NOT NULL AND isfinite(volume) AND end_date > start_date
GROUP BY ALL ORDER BY ALL
"""

EXACT_OBJECT_COUNTS = """
SELECT region, year(end_date)::INT AS year, count(*) AS readings, count(DISTINCT object_id) AS objects
FROM meter_readings JOIN postcode_regions USING (postcode)
WHERE object_id IS NOT NULL AND end_date IS NOT NULL AND region IS NOT NULL
GROUP BY ALL ORDER BY ALL
"""


def test_approx_quartiles_are_within_one_percent_rank_error(result, tables):
    approx = result("approx_rate_quartiles", tables, "object_type", "year").to_dict(
        "records"
    )
    for row, exact in zip(
        approx, run_sql(SORTED_RATES, tables).to_pylist(), strict=True
    ):
        rates = exact.pop("rates")
        assert (
            row.items()
            >= {
                **exact,
                "readings": len(rates),
                "minimum": rates[0],
                "maximum": rates[-1],
            }.items()
        )
        for name, probability in QUARTILES.items():
            assert (
                bisect_left(rates, row[name]) <= (probability + 0.01) * len(rates) + 1
            )
            assert (
                bisect_right(rates, row[name]) >= (probability - 0.01) * len(rates) - 1
            )


def test_approx_object_counts_are_within_five_percent(result, tables):
    approx = result("approx_object_counts", tables, "region", "year")
    exact = run_sql(EXACT_OBJECT_COUNTS, tables).to_pandas()
    assert approx.drop(columns="objects").equals(exact.drop(columns="objects"))
    abs_error = (approx.objects - exact.objects).abs()
    assert (abs_error <= (0.05 * exact.objects).clip(lower=2)).mean() >= 0.95
    assert (abs_error <= (0.15 * exact.objects).clip(lower=5)).all()
