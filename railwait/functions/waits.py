"""Convert predicted wait times to minutes, proximity bands and marker sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, unix_micros, when

# Exclusive upper bounds for classifying a train as due or near.
DUE_SECONDS = 120
NEAR_SECONDS = 300

# Marker colour -> legend text for each proximity band, from nearest to farthest.
BANDS = {"red": "< 2 min", "orange": "2-5 min", "green": "> 5 min"}


def minutes(seconds: Column) -> Column:
    return seconds.cast("double") / 60


def total_seconds(seconds: Column) -> Column:
    """Sum integer seconds as a double.

    The sum cannot overflow and is exact up to 2**53, so means do not depend on partitioning.
    """
    return F.sum(seconds.cast("double"))


def latest_wait(timestamp_col: str) -> Column:
    """Aggregate to the minimum ``seconds`` among the rows with the latest timestamp."""
    return F.min(struct(-unix_micros(timestamp_col), "seconds"))["seconds"]


def _by_band(seconds: Column, due: str, near: str, far: str) -> Column:
    return (
        when(seconds < DUE_SECONDS, due)
        .when(seconds < NEAR_SECONDS, near)
        .when(seconds.isNotNull(), far)
    )


def band_color(seconds: Column) -> Column:
    return _by_band(seconds, *BANDS)


def band_legend(seconds: Column) -> Column:
    return _by_band(seconds, *BANDS.values())


def marker_size(seconds: Column) -> Column:
    """Return the marker size: 50 minus 2 per minute of wait, clamped to [10, 50]."""
    size = 50 - 2 * minutes(seconds)
    return when(size > 50, 50.0).when(size < 10, 10.0).otherwise(size)
