"""Date parsing, formatting and arithmetic."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    lit,
    raise_error,
    substring,
    trunc,
    when,
    year,
)

from panelrank.defaults import BACKTEST_DAYS

# Matches a yyyy-MM-dd prefix; a time component may follow.
ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse the leading yyyy-MM-dd date from a string.

    Invalid dates, such as 30 February, and other formats return null, or fail the job if ``strict`` is set.
    Empty strings return null in both modes.
    """
    parsed = when(text.rlike(ISO_DATE), substring(text, 1, 10).try_cast("date"))
    if not strict:
        return parsed
    return coalesce(
        parsed, when(text != "", raise_error(concat(lit("Not a date: "), text)))
    )


def format_date(date_col: Column) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return date_col.cast("string")


def cutoff_date(today: date, days: int = BACKTEST_DAYS) -> date:
    """Return the backtest cutoff. The offset is a fixed number of days, so it is not always a calendar year."""
    return today - timedelta(days=days)


def days_before(date_col: Column, reference_date: date) -> Column:
    """Return the number of days from ``date_col`` to ``reference_date``; negative if ``date_col`` is later."""
    return datediff(lit(reference_date), date_col)


def day_distance(date_col: Column, reference_date: date) -> Column:
    """Return the absolute difference in days between ``date_col`` and ``reference_date``."""
    return F.abs(days_before(date_col, reference_date))


def trade_year() -> Column:
    """Extract the calendar year from ``trade_date``."""
    return year("trade_date").alias("trade_year")


def trade_month() -> Column:
    """Truncate ``trade_date`` to the first day of the month."""
    return trunc("trade_date", "month").alias("trade_month")
