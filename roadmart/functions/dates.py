"""Date expressions that avoid timestamp conversion, so the session time zone cannot shift a date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadmart.functions.columns import ColumnOrName


def weekday(date_col: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(date_col) - 1


def week_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(date_col, F.weekday(date_col))


def year_start(year: ColumnOrName) -> Column:
    """Return 1 January of the given year."""
    return F.make_date(year, F.lit(1), F.lit(1))


def year_end(year: ColumnOrName) -> Column:
    """Return 31 December of the given year."""
    return F.make_date(year, F.lit(12), F.lit(31))


def format_year(year: ColumnOrName) -> Column:
    """Format a year as four digits."""
    return F.format_string("%04d", year)


def format_year_month(date_col: ColumnOrName) -> Column:
    """Format a date as 'yyyy-MM'."""
    return F.format_string("%04d-%02d", F.year(date_col), F.month(date_col))


def format_month_year(month: ColumnOrName, year: ColumnOrName) -> Column:
    """Format a month and year as 'MM/yyyy'."""
    return F.format_string("%02d/%04d", month, year)


def explode_date_range(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Explode an inclusive date range into one row per day. Null or reversed bounds produce no rows."""
    start = F.unix_date(start_date)
    end = F.unix_date(end_date)
    epoch_days = F.when(start <= end, F.sequence(start, end))
    return F.explode(F.transform(epoch_days, F.date_from_unix_date))
