"""Parse spreadsheet text cells into typed columns. Invalid values become null instead of raising an error."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A(-?[0-9]+)(\.0+)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"

_EXCEL_EPOCH = datetime(1899, 12, 30)
_SECONDS_PER_DAY = 86_400


def trim_to_null(cell: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty or 'NaN' (case-insensitive)."""
    text = F.trim(cell)
    return F.when(~F.lower(text).isin("", "nan"), text)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a string such as '6' or '6.0' as the given integer type."""
    return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(data_type)


def parse_unit_price(text: Column) -> Column:
    """Parse a plain decimal string of any length, rounding half to even at three decimal places.

    Digits past the fourth place can only break a tie, so they are collapsed to one digit before the cast.
    """
    shortened = F.regexp_replace(text, r"(?<=\.[0-9]{4})0*[1-9][0-9]*", "1")
    rounded = F.bround(shortened.try_cast("decimal(18,5)"), 3)
    return F.when(text.rlike(_DECIMAL_PATTERN), rounded.try_cast("decimal(12,3)"))


def parse_text_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in YYYY-MM-DD HH:MM format, with optional seconds."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_serial_timestamp(text: Column) -> Column:
    """Parse an Excel serial date (days since 1899-12-30) to the nearest second, for years 1 to 9999."""
    seconds = F.rint(text.try_cast("double") * _SECONDS_PER_DAY)
    min_seconds = (datetime.min - _EXCEL_EPOCH).total_seconds()
    max_seconds = (datetime.max.replace(microsecond=0) - _EXCEL_EPOCH).total_seconds()
    elapsed = F.make_dt_interval(
        secs=F.when(seconds.between(min_seconds, max_seconds), seconds)
    )
    return F.lit(_EXCEL_EPOCH.isoformat()).cast("timestamp_ntz") + elapsed
