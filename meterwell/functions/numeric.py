"""Arithmetic that treats NaN and infinity as missing values."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite. Returns false for NaN, which Spark orders above infinity, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def total(value: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 instead of null if the input is empty or all null."""
    return F.zeroifnull(F.sum(value))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, columns)


def ascending_sequence(start: Column, stop: Column) -> Column:
    """Return the array ``start, start + 1, ..., stop``, or null where ``sequence`` would be descending."""
    return F.when(start <= stop, F.sequence(start, stop))
