import numpy as np
import pytest

from railwait import schemas
from railwait.catalog import load_sql_files
from railwait.models import queries
from railwait.models.station_profiles import (
    MIN_ARRIVALS,
    cluster_profiles,
    cluster_stations,
)
from tests.support import assert_matches_sql, group_by_label, collect_sorted_rows, table

PROFILES_SQL = load_sql_files()["wait_profiles"]


def make_gold_df(waits: dict[str, int]):
    rows = [("a", "Red", station, seconds) for station, seconds in waits.items()]
    return table(rows * MIN_ARRIVALS, schemas.GOLD)


def sum_squared_deviations(profiles: np.ndarray) -> float:
    return ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_profiles_are_wait_distributions_of_stations_with_enough_arrivals(
    spark, any_data
):
    result_df = queries.station_profile_clusters(spark, any_data)
    assert_matches_sql(result_df.drop("cluster"), PROFILES_SQL, any_data)


def test_four_clusters_explain_substantial_variance(spark, sample_data):
    pdf = queries.station_profile_clusters(spark, sample_data).toPandas()
    profiles = np.stack(pdf.profile)
    assert set(pdf.cluster) == {0, 1, 2, 3}
    inertia = sum(
        sum_squared_deviations(profiles[pdf.cluster == cluster]) for cluster in range(4)
    )
    assert inertia < 0.55 * sum_squared_deviations(profiles)


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_equal_profiles_share_a_cluster_and_rare_ones_get_their_own(kinds):
    waits = {f"common {n}": -5 for n in range(60)} | {
        f"rare {n}": 300 * n for n in range(1, kinds)
    }
    clustered_df = cluster_stations(make_gold_df(waits))
    assert group_by_label(
        collect_sorted_rows(clustered_df.select("station", "cluster"))
    ) == group_by_label(waits.items())
    assert [1.0, 0, 0, 0, 0, 0] in [
        centroid.profile for centroid in cluster_profiles(clustered_df).collect()
    ]
