import random
from itertools import combinations_with_replacement
from math import asin, cos, radians, sin, sqrt

from railwait.operators.proximity import EARTH_RADIUS_METERS, with_area
from tests.support import (
    group_by_label,
    reference_connected_components,
    collect_sorted_rows,
    table,
)


def haversine_meters(point_a: tuple, point_b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(radians, (*point_a, *point_b))
    lon_term = cos(lat_a) * cos(lat_b) * sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * EARTH_RADIUS_METERS * asin(sqrt(sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def test_areas_match_connected_components_of_nearby_points():
    rng = random.Random(7)
    town = [(rng.uniform(-38.1, -38), rng.uniform(-0.08, 0.08)) for _ in range(160)]
    date_line = [
        (rng.uniform(0, 0.05), rng.choice([-1, 1]) * rng.uniform(179.98, 180))
        for _ in town
    ]
    pole = [(rng.uniform(89.96, 90), rng.uniform(-180, 180)) for _ in range(40)]
    dense_cluster = [(10 + rng.random() / 1e4, 10.0) for _ in range(50)] + [
        (10.0, 10.0)
    ] * 20
    points = town + date_line[:30] + pole + dense_cluster
    pairs = combinations_with_replacement(range(len(points)), 2)
    nearby_pairs = [
        pair for pair in pairs if haversine_meters(*(points[n] for n in pair)) <= 1000
    ]

    points_df = table(
        [(n, *point) for n, point in enumerate(points)], "n int, lat double, lon double"
    )
    assert group_by_label(
        collect_sorted_rows(with_area(points_df, 1000).select("n", "area"))
    ) == reference_connected_components(nearby_pairs)
