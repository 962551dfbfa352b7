"""Strict parsers for string columns. Values that do not match the expected format become null.

Spark's casts are too lenient for exported data: they accept ``2019`` as a date and ``1e3`` or ``NaN``
as numbers. Each parser therefore checks the format first and relies on the cast to validate the value.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwell.functions.numeric import ColumnOrName, as_column

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"


def _match_or_null(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _match_or_null(as_column(text), _DATE).try_cast("date")


def parse_utc_time(text: ColumnOrName) -> Column:
    """Parse a valid UTC timestamp in ``yyyy-MM-ddTHH:mm:ssZ`` format, regardless of the session time zone."""
    return _match_or_null(as_column(text), _DATE + r"T\d{2}:\d{2}:\d{2}Z").try_cast(
        "timestamp_ltz"
    )


def parse_number(text: ColumnOrName, decimal_separator: str = ".") -> Column:
    """Parse digits with an optional minus sign and fractional part as a double, ignoring surrounding spaces."""
    number = _match_or_null(
        F.trim(text), rf"-?\d+(?:{re.escape(decimal_separator)}\d+)?"
    )
    return F.translate(number, decimal_separator, ".").cast("double")


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer of up to 18 digits, truncating any fractional part (``2018.0`` becomes 2018)."""
    number = _match_or_null(F.trim(text), r"-?\d{1,18}(?:\.\d+)?")
    return F.substring_index(number, ".", 1).cast("bigint")
