"""UTC date and timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from railwait.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# The pipeline polls, drains and refreshes once per cycle.
CYCLE_SECONDS = 2 * MINUTE

TIMETABLE_HOURS = 48


def period_index(instant: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` from the epoch to the timestamp."""
    return floor_div(unix_micros(instant), seconds * MICROS_PER_SECOND)


def period_start(instant: Column | str, seconds: int) -> Column:
    """Floor the timestamp to the start of its period of length ``seconds``."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    return pmod(period_index(instant, HOUR), lit(24)).cast("int")


def is_weekend(instant: Column | str) -> Column:
    return weekday(utc_date(instant)) >= 5


def timetable_hour(instant: Column | str) -> Column:
    """Return the UTC hour as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return utc_hour(instant) + 24 * is_weekend(instant).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(instant) + seconds * MICROS_PER_SECOND)


def iso_text(instant: Column | str) -> Column:
    """Format as UTC ISO 8601 with six fractional digits, e.g. ``2024-03-12T08:00:01.000250``."""
    micros = unix_micros(instant)
    fraction = pmod(micros, lit(MICROS_PER_SECOND))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    whole_seconds = timestamp_add("MICROSECOND", micros - fraction, epoch).cast(
        "string"
    )
    return concat(
        replace(whole_seconds, lit(" "), lit("T")),
        lit("."),
        lpad(fraction.cast("string"), 6, "0"),
    )


def parse_iso_text(text: Column) -> Column:
    """Parse the :func:`iso_text` format, with optional fractional seconds; NULL if invalid."""
    is_iso = text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z")
    return when(is_iso, concat(text, lit("Z")).try_cast("timestamp"))
