"""Date arithmetic on timestamps without a time zone.

`date_trunc`, `date_format` and `timestamp_diff` convert these through the session time zone,
shifting values that fall in a DST transition. These helpers do not depend on the session.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    current_date,
    datediff,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    unix_date,
)

from swapmeet.functions.columns import as_column
from swapmeet.model import TIMESTAMP_TYPE

EPOCH = date(1970, 1, 1)


def as_date(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def start_of_day(day: date) -> Column:
    """Return the start of `day`. Comparing a timestamp column to it allows predicate pushdown."""
    return date_literal(day).cast(TIMESTAMP_TYPE)


def as_of_date(as_of: date | None = None) -> Column:
    """Return `as_of` if given, for reproducible reports, or otherwise the current date."""
    return current_date() if as_of is None else date_literal(as_of)


def days_since(timestamp: Column | str, as_of: date | None = None) -> Column:
    return datediff(as_of_date(as_of), as_date(timestamp))


def epoch_day(timestamp: Column | str) -> Column:
    """Return days since the Unix epoch; `date_from_unix_date` converts back to a date."""
    return unix_date(as_date(timestamp))


def month_index(timestamp: Column | str) -> Column:
    """Return months since year 0, an integer that is cheap to group by and subtract."""
    day = as_date(timestamp)
    return F.year(day) * 12 + F.month(day) - 1


def format_month(month: Column | str) -> Column:
    """Format a `month_index` as yyyy-MM, e.g. 2024-02."""
    year = floor(as_column(month) / 12)
    month_of_year = as_column(month) % 12 + 1
    return concat(lpad(year, 4, "0"), lit("-"), lpad(month_of_year, 2, "0"))


def truncate_to_hour(timestamp: Column | str) -> Column:
    return as_date(timestamp).cast(TIMESTAMP_TYPE) + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, truncated to an integer."""
    return (as_column(end) - as_column(start)).cast("long")


def fractional_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional 24-hour days."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / 86_400
