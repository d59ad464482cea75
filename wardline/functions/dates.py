"""Strict date and time expressions that ignore the session's time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"


def parse_iso_date(column: str) -> Column:
    """Parse the year-month-day string in `column` as a date, returning null if it is invalid.

    A cast alone would also accept `2021`, padded strings and timestamps.
    """
    return F.expr(
        f"IF({column} RLIKE r'{_DATE_PATTERN}', try_cast({column} AS DATE), NULL)"
    )


def parse_hour(text: Column) -> Column:
    """Extract the hour from an `HH:MM` string, returning null if it is invalid."""
    return F.when(text.rlike(_TIME_PATTERN), F.substring(text, 1, 2).try_cast("int"))


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of years from `start` to `end`, rounded to the nearest integer."""
    return F.rint(F.datediff(end, start) / DAYS_PER_YEAR).cast("int")


def to_utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start_date(date_col: Column | str) -> Column:
    """Return the Monday on or before `date_col`."""
    return F.date_sub(date_col, F.weekday(date_col))
