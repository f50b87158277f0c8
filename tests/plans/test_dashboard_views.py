"""Test the dashboard views against hand-calculated results for ten gold rows."""

import pytest

from railwait import schemas
from railwait.plans import maps, queries, waits
from railwait.sources.gold import to_gold
from tests.support import assert_rows, physical_plan, collect_sorted_rows, table

PREDICTIONS = [
    ("a1", "Red", "Quay", 15),
    ("a2", "Red", "Quay", 119),
    ("a2", "Red", "Quay", 0),
    ("a3", "Red", "Mill", 120),
    ("a4", "Red", "Mill", 299),
    ("a5", "Red", "St. Ann's", 300),
    ("a6", "Red", "Heath", 1200),
    ("a7", "Red", "Heath", 1800),
    ("a8", None, "Unlisted Halt", 60),
    ("a9", "Red", None, 9),
    ("a10", "Red", "Quay", None),
]
STATIONS = [
    ("Quay", 1.0, 2.0),
    ("Mill", 1.5, 2.0),
    ("St. Ann's", 1.0, 2.5),
    ("Heath", 3.0, 4.0),
]


@pytest.fixture
def gold():
    return to_gold(table(PREDICTIONS, schemas.GOLD))


@pytest.fixture
def stations():
    return table(STATIONS, schemas.STATIONS)


def test_summary_metrics(gold):
    assert_rows(
        waits.summary(gold), [(10, 5, 392.2 / 60, 0.0, "6.5 min", "0.0 min", "10")]
    )
    assert_rows(waits.summary(gold.limit(0)), [(0, 0, None, None, None, None, "0")])


def test_rankings_break_ties_by_name_and_round_after_sorting(gold):
    assert_rows(waits.busiest_stations(gold, 2), [(1, "Quay", 3), (2, "Heath", 2)])
    assert_rows(
        waits.shortest_mean_waits(gold, 3).drop("avg_seconds"),
        [(1, "Quay", 0.7), (2, "Unlisted Halt", 1.0), (3, "Mill", 3.5)],
    )
    assert_rows(
        waits.next_arrivals(gold, 3).drop("seconds"),
        [(1, "Quay", "Red", 0.0), (2, None, "Red", 0.2), (3, "Quay", "Red", 0.2)],
    )


def test_histogram_includes_min_and_max(gold):
    expected_counts = {0: 3, 1: 2, 2: 1, 4: 1, 5: 1, 20: 1, 29: 1}
    assert_rows(
        waits.histogram(gold).select("bin", "arrivals"), expected_counts.items()
    )
    assert_rows(waits.histogram(gold.where("seconds = 120")), [(0, 2.0, 2.0, 1)])


def test_histogram_is_exact_across_bigint_range():
    extreme_rows = [("a", "Red", "Quay", wait) for wait in (-(2**63), -1, 0, 2**63 - 1)]
    bins_df = waits.histogram(table(extreme_rows, schemas.GOLD)).select(
        "bin", "arrivals"
    )
    assert_rows(bins_df, [(0, 1), (14, 1), (15, 1), (29, 1)])


def test_marker_bands_are_assigned_before_rounding(gold, stations):
    markers_df = maps.map_points(gold, stations).select("label", "color", "size")
    assert_rows(
        markers_df,
        [
            ("Quay<br>0.0 min", "red", 50.0),
            ("Quay<br>0.2 min", "red", 49.5),
            ("Quay<br>2.0 min", "red", 50 - 119 / 30),
            ("Mill<br>2.0 min", "orange", 46.0),
            ("Mill<br>5.0 min", "orange", 50 - 299 / 30),
            ("St. Ann's<br>5.0 min", "green", 40.0),
            ("Heath<br>20.0 min", "green", 10.0),
            ("Heath<br>30.0 min", "green", 10.0),
        ],
    )
    assert maps.map_points(gold, stations, color="orange").count() == 2


@pytest.mark.parametrize(
    "summarise, view",
    [
        (waits.band_totals, waits.summary),
        (waits.band_totals, waits.busiest_stations),
        (waits.band_totals, waits.shortest_mean_waits),
        (waits.wait_counts, waits.histogram),
        (waits.wait_counts, waits.fixed_width_histogram),
    ],
)
def test_view_of_merged_aggregates_matches_view_of_gold_rows(gold, summarise, view):
    partial_dfs = [
        summarise(gold.where(f"seconds % 2 = {remainder}")) for remainder in (0, 1)
    ]
    assert_rows(
        view(summarise(partial_dfs[0].union(partial_dfs[1]))),
        collect_sorted_rows(view(gold)),
    )


def test_preview_returns_source_rows_and_total_count(gold):
    preview_rows = collect_sorted_rows(waits.preview(gold, 4))
    assert len(preview_rows) == 4
    assert {row[:4] for row in preview_rows} < set(PREDICTIONS)
    assert {row[4] for row in preview_rows} == {10}


@pytest.mark.parametrize(
    "query",
    [queries.busiest_stations, queries.next_arrivals, queries.shortest_avg_waits],
)
def test_rankings_prune_scan_and_avoid_global_sort(spark, sample_data, query):
    plan = physical_plan(query(spark, sample_data))
    assert "TakeOrderedAndProject" in plan and "IsNotNull(seconds)" in plan
    assert "rangepartitioning" not in plan and "arrival_id" not in plan


@pytest.mark.parametrize("query", [queries.enriched_arrivals, queries.map_points])
def test_coordinate_lookup_uses_broadcast_join_without_shuffle(
    spark, sample_data, query
):
    plan = physical_plan(query(spark, sample_data))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
