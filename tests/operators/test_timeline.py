import random
import statistics

import pytest
from pyspark.sql import functions as F

from railwait.operators import timeline
from tests.support import assert_rows, at, table

MAX_GAP_SECONDS = 60


@pytest.fixture(scope="module")
def times() -> list[int]:
    """Event times in seconds, spanning several blocks with gaps above and below MAX_GAP_SECONDS."""
    return sorted(random.Random(8).sample(range(0, 6000, 10), 170))


def test_previous_row_is_used_only_within_max_gap(times):
    df = table(
        [("a", at(time), time) for time in times], "key string, time timestamp, n int"
    )
    result_df = timeline.with_previous(
        df, ["key"], "time", MAX_GAP_SECONDS, {"before": "n"}
    )
    expected = [
        (n, max((t for t in times if n - MAX_GAP_SECONDS <= t < n), default=None))
        for n in times
    ]
    assert_rows(result_df.select("n", "before"), expected)


def test_computes_time_to_next_row_with_different_label(times):
    rng = random.Random(9)
    events = [
        (time, label)
        for time in times
        for label in rng.choice(["a", "a", "b", "ab", "abc"])
    ]

    def expected_wait(time, label):
        waits = (
            other_time - time
            for other_time, other_label in events
            if other_label != label
        )
        return min(
            (float(wait) for wait in waits if 0 <= wait <= MAX_GAP_SECONDS),
            default=None,
        )

    df = table(
        [(at(n), n, label) for n, label in events],
        "time timestamp, n int, label string",
    )
    result_df = timeline.with_time_to_next_other_label(
        df, [], "time", "label", MAX_GAP_SECONDS, "wait"
    )
    assert_rows(
        result_df.drop("time"), [(*event, expected_wait(*event)) for event in events]
    )


def test_trailing_moments_are_numerically_stable_with_large_mean(times):
    rng = random.Random(10)
    values = {time: 1e5 + rng.random() for time in times}

    def expected_moments(time):
        window = [
            value for t, value in values.items() if time - MAX_GAP_SECONDS <= t < time
        ]
        stddev = statistics.stdev(window) if len(window) > 1 else None
        return len(window), statistics.fmean(window) if window else None, stddev

    df = table(
        [(at(n), n, x) for n, x in values.items()], "time timestamp, n int, x double"
    )
    result_df = timeline.with_trailing_moments(df, [], "time", "x", MAX_GAP_SECONDS)
    assert_rows(
        result_df.drop("time", "x"), [(time, *expected_moments(time)) for time in times]
    )


def test_join_spans_matches_each_row_once_regardless_of_span_length():
    hours = [
        ("brief", 0.9),
        ("brief", 1.1),
        *(("endless", hour) for hour in range(0, 900, 3)),
    ]
    df = table(
        [(key, at(hour * 3600)) for key, hour in hours], "key string, time timestamp"
    )
    spans_df = df.groupBy("key").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    joined_df = timeline.join_spans(df, spans_df, ["key"], "time", ("first", "last"))
    assert_rows(
        joined_df.select("key", "time"), [(key, at(hour * 3600)) for key, hour in hours]
    )
