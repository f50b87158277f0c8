"""Test sketch estimates and stratified sampling against exact results."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import avg, col, when

from railwait.plans import estimates, queries
from tests.support import database, collect_sorted_rows

GOLD_SUBQUERY = "(FROM predictions WHERE seconds IS NOT NULL)"


def test_quantiles_are_observed_values_within_rank_error(spark, any_data):
    waits = defaultdict(list)
    gold = database(any_data).sql(f"SELECT line_name, seconds FROM {GOLD_SUBQUERY}")
    for line, seconds in gold.fetchall():
        waits["line", line].append(seconds)
        waits["network", None].append(seconds)

    actual_rows = collect_sorted_rows(queries.approx_wait_quantiles(spark, any_data))
    assert Counter(row[:2] for row in actual_rows) == Counter(list(waits))
    for scope, line, arrival_count, *quantile_estimates in actual_rows:
        values = waits[scope, line]
        assert arrival_count == len(values)
        for estimate, probability in zip(
            quantile_estimates, estimates.QUANTILES.values()
        ):
            assert estimate in values
            assert fmean(value <= estimate for value in values) >= probability - 0.005
            assert fmean(value < estimate for value in values) <= probability + 0.005


def test_daily_and_weekly_distinct_counts_are_within_tolerance(spark, any_data):
    exact_counts = database(any_data).sql(f"""
        WITH dated AS (SELECT *, ingested_at::DATE AS seen FROM {GOLD_SUBQUERY})
        SELECT day, count(*) FILTER (seen = day),
               count(DISTINCT arrival_id) FILTER (seen = day),
               count(DISTINCT station) FILTER (seen = day),
               count(DISTINCT arrival_id), count(DISTINCT station)
        FROM (SELECT DISTINCT seen AS day FROM dated) JOIN dated ON seen BETWEEN day - 6 AND day
        GROUP BY day ORDER BY day
    """)
    approx_counts = sorted(
        collect_sorted_rows(queries.approx_distinct_counts(spark, any_data))
    )
    for actual, expected in zip(approx_counts, exact_counts.fetchall(), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def assert_finds_heavy_hitters(
    actual_rows: list[tuple], counts: dict[str, int]
) -> None:
    total = sum(counts.values())
    assert {row[0] for row in actual_rows} >= {
        name for name, n in counts.items() if n >= 0.01 * total
    }
    for station, estimate, reported_total in actual_rows:
        assert counts[station] >= 0.008 * total
        assert abs(estimate - counts[station]) <= 0.002 * total
        assert reported_total == total


def test_busy_stations_finds_heavy_hitters(spark, any_data):
    sql = f"SELECT station, count(*) FROM {GOLD_SUBQUERY} WHERE station IS NOT NULL GROUP BY station"
    counts = dict(database(any_data).sql(sql).fetchall())
    assert_finds_heavy_hitters(
        collect_sorted_rows(queries.approx_busy_stations(spark, any_data)), counts
    )


def test_busy_stations_when_cardinality_exceeds_sketch_size(spark):
    bucket = col("id") % 1000
    name = (
        when(bucket < 10, "edge").when(bucket < 17, "under").when(bucket < 350, "hub")
    )
    gold_df = spark.range(200_000).select(
        name.otherwise(col("id").cast("string")).alias("station")
    )
    counts = dict(collect_sorted_rows(gold_df.groupBy("station").count()))
    assert_finds_heavy_hitters(
        collect_sorted_rows(estimates.busy_stations(gold_df)), counts
    )


def test_map_sample_is_stratified_by_station_and_band(spark, any_data):
    markers = collect_sorted_rows(
        queries.map_points(spark, any_data).select("station", "color", "seconds")
    )
    sample_df = queries.sample_map_points(spark, any_data)
    sampled_rows = collect_sorted_rows(
        sample_df.select("station", "color", "seconds", "weight")
    )

    stratum_sizes = Counter(marker[:2] for marker in markers)
    assert Counter(row[:2] for row in sampled_rows) == {
        key: min(n, 50) for key, n in stratum_sizes.items()
    }
    assert Counter(row[:3] for row in sampled_rows) <= Counter(markers)
    assert sum(row[3] for row in sampled_rows) == pytest.approx(len(markers))


def test_weighted_map_sample_preserves_mean_wait(spark, sample_data):
    (exact_mean,) = queries.map_points(spark, sample_data).agg(avg("seconds")).first()
    sampled_rows = collect_sorted_rows(
        queries.sample_map_points(spark, sample_data).select("seconds", "weight")
    )
    assert fmean(*zip(*sampled_rows)) == pytest.approx(exact_mean, rel=0.05)
