"""Read and parse spreadsheets exported as delimited text, with preambles and footers mixed in with the data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.operators.joins import join_summary
from meterwell.scratch import checkpoint

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Spark's placeholder for an empty value in a partition directory name.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one exported sheet per file as ``sheet``, ``line_no`` and ``line_text``.

    ``sheet`` is the file name without its extension, or the partition value for files in a ``sheet=<name>``
    directory. Characters that are invalid in file names may be percent-encoded.

    Files of any size are read as input splits. Each task numbers its own lines, and only the per-split line counts
    are ordered by offset, which avoids sorting the lines themselves.
    """
    lines = checkpoint(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("row"),
            F.regexp_replace("value", r"\r\z", "").alias("line_text"),
        )
    )
    splits = lines.groupBy("file", "offset").agg(
        F.count("*").alias("lines"), F.min("row").alias("first_row")
    )
    shift = (
        F.sum("lines").over(Window.partitionBy("file").orderBy("offset"))
        - F.col("lines")
        - F.col("first_row")
    )
    shifts = splits.select(
        "file", "offset", _sheet_name().alias("sheet"), shift.alias("shift")
    )
    line_no = (F.col("row") + F.col("shift") + 1).alias("line_no")
    return join_summary(lines, shifts, ["file", "offset"], spread_by="row").select(
        "sheet", line_no, "line_text"
    )


def _sheet_name() -> Column:
    """Extract the sheet name from the file path. Paths are URI-encoded, and Spark also escapes partition values."""

    def url_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    partition = F.regexp_extract("file", r"/sheet=([^/]+)/[^/]*\z", 1)
    file_stem = F.regexp_extract("file", r"([^/]+?)(\.[^./]*)?\z", 1)
    name = (
        F.when(partition == _EMPTY_PARTITION, "")
        .when(partition != "", url_decode(partition))
        .otherwise(file_stem)
    )
    return url_decode(url_decode(name))


def extract_cells(
    lines: DataFrame, text_col: str, positions: Mapping[str, int], separator: str = ";"
) -> DataFrame:
    """Parse ``text_col`` as CSV and replace it with the cells at the given zero-based positions.

    Separators inside double quotes are treated as literal text. Empty and missing cells are null.
    """
    schema = ", ".join(
        f"cell_{position} string" for position in range(max(positions.values()) + 1)
    )
    line = F.ltrim(F.col(text_col), F.lit(BYTE_ORDER_MARK))
    cells = F.from_csv(line, schema, {"sep": separator, "escape": '"'})
    # The explode ensures each line is parsed once; otherwise every downstream filter would re-evaluate from_csv.
    parsed_df = lines.withColumn("_cells", F.explode(F.array(cells)))
    cell_columns = {
        name: F.col(f"_cells.cell_{position}") for name, position in positions.items()
    }
    return parsed_df.withColumns(cell_columns).drop(text_col, "_cells")
