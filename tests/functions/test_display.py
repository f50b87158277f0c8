import numpy as np
from pyspark.sql.functions import lit

from railwait.functions import display, waits
from tests.support import evaluate

WAITS = [*range(-130, 3601), 10**9, 10**12]


def test_round_to_tenths_matches_numpy_rounding():
    actual = evaluate(
        lambda s: display.round_to_tenths(waits.minutes(s)), "bigint", WAITS
    )
    assert actual == list(np.round(np.array(WAITS) / 60, 1))


def test_format_minutes_matches_python_rounding():
    actual = evaluate(
        lambda s: display.format_minutes(waits.minutes(s)), "bigint", WAITS
    )
    assert actual == [f"{seconds / 60:.1f} min" for seconds in WAITS]


def test_marker_labels_always_have_one_decimal():
    actual = evaluate(
        lambda s: display.format_wait_label(lit("Quay"), waits.minutes(s)),
        "bigint",
        WAITS,
    )
    assert actual == [
        f"Quay<br>{np.round(seconds / 60, 1):.1f} min" for seconds in WAITS
    ]


def test_formats_sizes_as_bytes_and_megabytes():
    sizes = [0, 131_072, 393_216, 2**40]
    assert evaluate(display.bytes_text, "bigint", sizes) == [
        f"{n:,} bytes" for n in sizes
    ]
    assert evaluate(display.megabytes_text, "bigint", sizes) == [
        f"{n / 2**20:.2f} MB" for n in sizes
    ]


def test_bands_change_at_exactly_two_and_five_minutes():
    colors = evaluate(waits.band_color, "bigint", [-5, 119, 120, 299, 300, None])
    assert colors == ["red", "red", "orange", "orange", "green", None]


def test_marker_size_is_clamped_and_propagates_null():
    sizes = evaluate(waits.marker_size, "bigint", [-60, 0, 15, 1200, 1800, None])
    assert sizes == [50, 50, 49.5, 10, 10, None]
