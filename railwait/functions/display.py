"""Number formatting for the dashboard and storage reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    format_number,
    lit,
    rint,
    substring,
    when,
)

from railwait.functions.clock import iso_text

_MEGABYTE = 1024 * 1024

# At or above this magnitude, casting a double to string uses scientific notation.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


def _format_double(number: Column, pattern: str) -> Column:
    """Format the exact binary value of a double, rounding half to even."""
    return call_function("format_number", number, lit(pattern))


def round_to_tenths(number: Column) -> Column:
    """Round to one decimal for table cells: scale by ten, round half to even and scale back."""
    return rint(number * 10) / 10


def format_minutes(minutes: Column) -> Column:
    """Format a wait like ``6.5 min``. Rounds the exact value, unlike :func:`round_to_tenths`."""
    return concat(_format_double(minutes, "0.0"), lit(" min"))


def format_count(count: Column) -> Column:
    return format_number(count, 0)


def bytes_text(size: Column) -> Column:
    return concat(format_count(size), lit(" bytes"))


def megabytes_text(size: Column) -> Column:
    return concat(_format_double(size / _MEGABYTE, "0.00"), lit(" MB"))


def format_time_of_day(timestamp: Column) -> Column:
    """Format the UTC time as ``HH:MM:SS``."""
    return substring(iso_text(timestamp), 12, 8)


def format_wait_label(station: Column, minutes: Column) -> Column:
    """Format the hover text for a map marker."""
    rounded = round_to_tenths(minutes)
    text = when(F.abs(rounded) < _SCIENTIFIC_NOTATION_THRESHOLD, rounded.cast("string"))
    return concat(
        station,
        lit("<br>"),
        text.otherwise(_format_double(rounded, "0.0")),
        lit(" min"),
    )


def format_count_label(station: Column, arrivals: Column) -> Column:
    """Format the hover text for a heatmap point."""
    return concat(station, lit("<br>Arrivals: "), arrivals.cast("string"))
