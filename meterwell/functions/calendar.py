"""Calendar arithmetic and Dutch public holidays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwell.functions.numeric import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# Indicator columns for Monday (0) to Sunday (6).
WEEKDAY_COLUMNS = tuple(f"weekday_{weekday}" for weekday in range(7))

# Fixed-date holidays as (month, day): New Year's Day, Christmas Day and Boxing Day.
FIXED_HOLIDAYS = ((1, 1), (12, 25), (12, 26))

# Day offsets from Easter Sunday: Good Friday, Easter Sunday and Monday, Ascension Day, Whit Sunday and Monday.
EASTER_HOLIDAYS = (-2, 0, 1, 39, 49, 50)

# The royal holiday is 30 April up to and including this year, and 27 April afterwards.
LAST_QUEENS_DAY_YEAR = 2013


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def date_in_year(year: Column, month: int, day: int) -> Column:
    return F.make_date(year, F.lit(month), F.lit(day))


def easter_sunday(year: Column) -> Column:
    """Compute Western Easter, the Sunday after the paschal full moon, using the Gauss-Lichtenberg algorithm."""
    century = F.floor(year / 100)
    lunar_cycle = year % 19
    lunar_shift = 15 + F.floor((3 * century + 3) / 4) - F.floor((8 * century + 13) / 25)
    moon_age = (19 * lunar_cycle + lunar_shift) % 30
    days_to_full_moon = moon_age - F.floor((moon_age + F.floor(lunar_cycle / 11)) / 29)
    return F.next_day(
        F.date_add(date_in_year(year, 3, 21), days_to_full_moon.cast("int")), "Sunday"
    )


def royal_holiday(year: Column) -> Column:
    """Return the date of King's or Queen's Day, moved to the preceding Saturday if it falls on a Sunday."""
    nominal_date = F.when(
        year <= LAST_QUEENS_DAY_YEAR, date_in_year(year, 4, 30)
    ).otherwise(date_in_year(year, 4, 27))
    return F.date_sub(nominal_date, (F.weekday(nominal_date) == 6).cast("int"))


def is_holiday(day: ColumnOrName) -> Column:
    """Check whether a date is a public holiday. Liberation Day (5 May) only counts every fifth year."""
    day = as_column(day)
    year = F.year(day)
    return (
        day.isin(
            royal_holiday(year),
            *(date_in_year(year, *month_day) for month_day in FIXED_HOLIDAYS),
        )
        | F.datediff(day, easter_sunday(year)).isin(*EASTER_HOLIDAYS)
        | ((day == date_in_year(year, 5, 5)) & (year % 5 == 0))
    )


def calendar_features(day: ColumnOrName) -> dict[str, Column]:
    """Return calendar feature expressions for a date, keyed by column name."""
    weekday = F.weekday(day)
    return {
        "year": F.year(day),
        "month": F.month(day),
        "iso_week": F.weekofyear(day),
        "day_of_year": F.dayofyear(day),
        "days_in_month": F.dayofmonth(F.last_day(day)),
        "weekday": weekday,
        "is_holiday": is_holiday(day).cast("int"),
        **{
            name: (weekday == index).cast("int")
            for index, name in enumerate(WEEKDAY_COLUMNS)
        },
    }
