"""Recurring job that loads new readings, recomputes rental review counts and reports metrics for both."""

from datetime import date

from pyspark.sql import SparkSession

from meterwell.plans.readings.incremental import YEARLY_SUMS, load_readings
from meterwell.plans.regional.rentals import run_daily_reviews
from meterwell.reporting import JobResult, report
from meterwell.sources.delimited import COMMA, Dialect, read_readings_export
from meterwell.sources.lookups import POSTCODE_LOOKUP
from meterwell.sources.store import Store
from meterwell.sources.tables import create_literal_table


def run_cleaning(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    run_date: date | None = None,
    dialect: Dialect = COMMA,
) -> JobResult:
    """Process the latest input files and report counts of processed and unmatched records.

    ``input_dir`` contains the CSV inputs ``readings``, ``reviews`` and ``listings``. ``store_dir`` contains
    the ``lookups`` and the outputs ``consumption`` and ``reviews``. Readings processed by an earlier run
    are skipped. An error in any stage aborts the job; it is safe to rerun.
    """
    store = Store(spark, f"{store_dir}/consumption")
    load_result = load_readings(
        store,
        read_readings_export(spark, f"{input_dir}/readings", dialect),
        POSTCODE_LOOKUP.load(spark, f"{store_dir}/lookups/postcodes"),
        run_date or date.today(),
    )
    reviews_result = run_daily_reviews(
        spark,
        reviews_path=f"{input_dir}/reviews",
        listings_path=f"{input_dir}/listings",
        lookup_path=f"{store_dir}/lookups/neighbourhoods",
        output_dir=f"{store_dir}/reviews",
    )
    counts = {
        **load_result.counts,
        "object_years": store.read(YEARLY_SUMS).count(),
        **reviews_result.counts,
    }
    return report(
        "cleaning run",
        create_literal_table(spark, counts.items(), "metric string, value bigint"),
        counts,
    )
