"""Lookup tables that map a key, such as a postcode or a neighbourhood, to its region."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwell.sources.tables import write_table


class DuplicateKeyError(ValueError):
    """Raised when a lookup table has a duplicate key, which would duplicate matching rows in a join."""


@dataclass(frozen=True)
class Lookup:
    """The key column and schema of a Parquet lookup table."""

    key: str
    schema: str

    def save(self, df: DataFrame, path: str) -> DataFrame:
        return write_table(df.to(StructType.fromDDL(self.schema)), path)

    def load(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the lookup table and validate key uniqueness, since lookups get edited by hand."""
        return self.checked(spark.read.schema(self.schema).parquet(path))

    def checked(self, df: DataFrame) -> DataFrame:
        """Return ``df`` if its non-null keys are unique; otherwise raise :class:`DuplicateKeyError`."""
        key_counts = df.dropna(subset=[self.key]).groupBy(self.key).count()
        duplicate = key_counts.filter(F.col("count") > 1).first()
        if duplicate:
            raise DuplicateKeyError(
                f"{self.key} {duplicate[self.key]!r} is in the lookup {duplicate['count']} times"
            )
        return df


POSTCODE_LOOKUP = Lookup("postcode", "postcode bigint, region string")
NEIGHBOURHOOD_LOOKUP = Lookup("neighbourhood", "neighbourhood string, region string")
