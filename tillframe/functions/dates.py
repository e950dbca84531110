"""Date arithmetic on wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def whole_days_before(timestamp: Column, reference_date: Column) -> Column:
    """Return the number of 24-hour days from ``timestamp`` to the start of ``reference_date``, rounded down.

    Noon on the previous day gives 0, and 01:00 on the reference date gives -1.
    """
    event_date = timestamp.cast("date")
    is_past_midnight = timestamp > event_date.cast("timestamp_ntz")
    return F.datediff(reference_date, event_date) - is_past_midnight.cast("bigint")


def month_number(timestamp: Column) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_start(month_index: Column) -> Column:
    """Convert a ``month_number`` value to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )
