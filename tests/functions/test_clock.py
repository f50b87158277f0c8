from datetime import date, datetime, timezone

from railwait.functions import clock
from railwait.functions.numbers import floor_div
from tests.support import at, evaluate

BEFORE_THE_EPOCH = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
# Falls in the hour that the test session's time zone skips for daylight saving time.
DST_GAP_INSTANT = datetime(2024, 3, 10, 2, 30, tzinfo=timezone.utc)
INSTANTS = [at(0), at(1.00025), at(86_399.999999), BEFORE_THE_EPOCH, DST_GAP_INSTANT]


def test_iso_text_is_utc_with_microsecond_precision():
    expected = [instant.strftime("%Y-%m-%dT%H:%M:%S.%f") for instant in INSTANTS]
    assert evaluate(clock.iso_text, "timestamp", INSTANTS) == expected


def test_iso_text_round_trips():
    round_trip = evaluate(
        lambda t: clock.parse_iso_text(clock.iso_text(t)), "timestamp", INSTANTS
    )
    assert round_trip == INSTANTS


def test_parse_iso_text_allows_missing_fraction_and_rejects_invalid_input():
    texts = [
        "2024-02-05T00:00:00",
        "2024-02-05",
        "2024",
        "2024-02-30T00:00:00",
        "now",
        None,
    ]
    assert evaluate(clock.parse_iso_text, "string", texts) == [at(0), *[None] * 5]


def test_period_includes_start_and_excludes_end():
    starts = evaluate(
        lambda t: clock.period_start(t, clock.CYCLE_SECONDS),
        "timestamp",
        [at(119.999999), at(120)],
    )
    assert starts == [at(0), at(120)]


def test_date_parts_use_utc():
    assert evaluate(clock.utc_date, "timestamp", INSTANTS[2:4]) == [
        date(2024, 2, 5),
        date(1969, 12, 31),
    ]
    assert evaluate(clock.utc_hour, "timestamp", INSTANTS) == [0, 0, 23, 23, 2]
    assert evaluate(clock.is_weekend, "timestamp", [at(-1), at(0)]) == [True, False]


def test_floor_div_is_exact_across_64_bit_range():
    values = [-(2**63), -61, -60, -1, 0, 59, 60, 2**53 + 1, 2**63 - 1]
    assert evaluate(lambda n: floor_div(n, 60), "bigint", values) == [
        n // 60 for n in values
    ]
