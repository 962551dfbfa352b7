"""Postcode-to-region lookup, built from the regions' postcode ranges or imported from a manually edited table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.intervals import expand_ranges
from meterwell.reporting import JobResult, count_where, report, quarantine_rows
from meterwell.scratch import checkpoint, scratch_path
from meterwell.sources.lookups import POSTCODE_LOOKUP
from meterwell.sources.tables import read_table


def explode_postcode_ranges(service_regions: DataFrame) -> DataFrame:
    """Explode each postcode range into one row per postcode, with the region that claims it."""
    ranges = service_regions.select("region", F.inline("postcode_ranges"))
    return expand_ranges(ranges, "start", "length", "postcode").select(
        "postcode", "region"
    )


def resolve_postcode_conflicts(claims: DataFrame) -> DataFrame:
    """Count ``claims`` per postcode and region, marking a pair ``accepted`` if no other region claims the postcode."""
    claim_counts = claims.groupBy("postcode", "region").agg(
        F.count("*").alias("claims")
    )
    accepted_flags = claims.groupBy("postcode").agg(
        (F.min("region") == F.max("region")).alias("accepted")
    )
    return claim_counts.join(accepted_flags, "postcode")


def run_postcode_lookup(
    spark: SparkSession, data_dir: str, lookup_dir: str
) -> JobResult:
    """Append the regions' postcodes to the raw claims table in ``lookup_dir`` and rebuild the lookup from it."""
    raw_path = f"{lookup_dir}/postcode_claims"
    lookup_path = f"{lookup_dir}/postcodes"
    claims = explode_postcode_ranges(read_table(spark, data_dir, "service_regions"))
    claims.write.mode("append").parquet(raw_path)

    resolved = checkpoint(
        resolve_postcode_conflicts(spark.read.schema(claims.schema).parquet(raw_path))
    )
    POSTCODE_LOOKUP.save(resolved.filter("accepted"), lookup_path)
    counts = {
        "accepted_postcodes": POSTCODE_LOOKUP.load(spark, lookup_path).count(),
        "rejected_claims": quarantine_rows(
            resolved.filter(~F.col("accepted")), f"{lookup_dir}/contested_postcodes"
        ),
    }
    return report("postcode lookup", resolved, counts)


def run_postcode_import(
    spark: SparkSession, data_dir: str, lookup_dir: str
) -> JobResult:
    """Save the manually edited postcode table, whose conflicts are already resolved, as the lookup."""
    path = f"{lookup_dir}/postcodes"
    lookup = POSTCODE_LOOKUP.save(read_table(spark, data_dir, "postcode_regions"), path)
    return report(
        "postcode import",
        lookup,
        count_where(lookup, postcodes=F.lit(True), no_region=F.isnull("region")),
    )


def postcode_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new postcode lookup and return all claims, rejecting postcodes claimed by multiple regions."""
    return run_postcode_lookup(spark, data_dir, scratch_path(spark, "lookups")).table
