"""Incrementally update daily review counts per region from a stream of rental reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterwell.plans.regional.rentals import (
    count_by_listing,
    count_by_region,
    load_listing_regions,
)
from meterwell.scratch import checkpoint, checkpoint_with_metrics
from meterwell.sources.store import Change, Store, StoredTable
from meterwell.streaming.runner import FileStreamSource, start_stream

REVIEW_COUNTS = StoredTable(
    "review_counts",
    "review_date date, region string, reviews bigint",
    key=("review_date", "region"),
    merge={"reviews": F.sum},
)


def follow_reviews(
    inbox: FileStreamSource, store: Store, data_dir: str
) -> StreamingQuery:
    """Start a stream that updates review counts per day and region, using a listings snapshot taken at startup."""
    regions = checkpoint(
        load_listing_regions(store.spark, data_dir).select("listing_id", "region")
    )

    def process_batch(change: Change, reviews: DataFrame) -> None:
        counts, metrics = checkpoint_with_metrics(
            count_by_region(count_by_listing(reviews), regions), rows=F.count("*")
        )
        change.add(REVIEW_COUNTS, counts, metrics["rows"])

    return start_stream(inbox, "rental_reviews", store, process_batch)
