"""Single-linkage spatial clustering without enumerating all nearby pairs."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    cos,
    explode,
    floor,
    greatest,
    least,
    radians,
    sin,
    struct,
)

from railwait.functions.constants import nested_literal
from railwait.operators.graph import connected_components
from railwait.operators.projection import union_all
from railwait.sources.scratch import materialize

EARTH_RADIUS_METERS = 6_371_000

_AXES = ("x", "y", "z")

# Offsets to cubes up to two grid steps away. Pairs are symmetric, so only half are needed.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]


def with_area(locations_df: DataFrame, max_meters: float) -> DataFrame:
    """Add an ``area`` label shared by locations connected by hops of at most ``max_meters``.

    ``lat`` and ``lon`` must be finite. Locations are bucketed into a 3D grid of cubes, which needs
    no special handling at the poles or the date line. A cube's diagonal equals the distance
    threshold, so all its locations share an area and connected components can run on the cubes.
    """
    max_chord = 2 * math.sin(max_meters / (2 * EARTH_RADIUS_METERS))
    lat, lon = radians("lat"), radians("lon")
    point = _vector(cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    cube = _vector(
        *(floor(col("point")[axis] / (max_chord / math.sqrt(3))) for axis in _AXES)
    )
    gridded_df = materialize(
        locations_df.withColumn("point", point).withColumn("cube", cube)
    )

    points_df = gridded_df.select("cube", "point").distinct()
    edges_df = _find_connected_cubes(points_df, max_chord).select(
        _cube_label(col("cube")).alias("source"),
        _cube_label(col("other_cube")).alias("target"),
    )
    labelled_df = gridded_df.withColumn("node", _cube_label(col("cube")))
    joined_df = labelled_df.join(connected_components(edges_df), "node", "left")
    return joined_df.select(
        *locations_df.columns, coalesce("component", "node").alias("area")
    )


def _find_connected_cubes(points_df: DataFrame, max_chord: float) -> DataFrame:
    """Find (``cube``, ``other_cube``) pairs whose closest points are within ``max_chord``.

    Comparing one sample point per cube resolves most dense neighbours. For the rest, only points
    within range of the other cube's bounding box enter a semi join, which stops at the first match.
    """
    cubes_df = points_df.groupBy("cube").agg(
        F.min("point").alias("sample"),
        _vector(*(F.min(col("point")[axis]) for axis in _AXES)).alias("low"),
        _vector(*(F.max(col("point")[axis]) for axis in _AXES)).alias("high"),
    )
    offsets = nested_literal(_NEIGHBOUR_OFFSETS, "array<array<int>>")
    other_cube = _vector(
        *(col("cube")[axis] + col("step")[i] for i, axis in enumerate(_AXES))
    )
    neighbours_df = (
        cubes_df.withColumn("step", explode(offsets))
        .withColumn("other_cube", other_cube)
        .join(
            cubes_df.toDF(*(f"other_{name}" for name in cubes_df.columns)), "other_cube"
        )
        .withColumn(
            "settled", _is_within(col("sample"), col("other_sample"), max_chord)
        )
    )
    neighbours_df = materialize(neighbours_df)
    unresolved_df = neighbours_df.where(~col("settled"))

    left_df = unresolved_df.join(points_df, "cube").where(
        _is_box_within("point", "other_low", "other_high", max_chord)
    )
    right_df = (
        unresolved_df.join(points_df.toDF("other_cube", "partner"), "other_cube")
        .where(_is_box_within("partner", "low", "high", max_chord))
        .select(struct("cube", "other_cube").alias("pair"), "partner")
    )
    join_condition = (struct("cube", "other_cube") == col("pair")) & _is_within(
        col("point"), col("partner"), max_chord
    )
    connected_dfs = [
        neighbours_df.where("settled"),
        left_df.join(right_df, join_condition, "left_semi"),
    ]
    return union_all(
        pairs_df.select("cube", "other_cube") for pairs_df in connected_dfs
    )


def _vector(*coordinates: Column) -> Column:
    return struct(
        *(coordinate.alias(axis) for coordinate, axis in zip(coordinates, _AXES))
    )


def _cube_label(cube: Column) -> Column:
    return concat_ws("/", *(cube[axis].cast("string") for axis in _AXES))


def _is_within(point_a: Column, point_b: Column, max_chord: float) -> Column:
    return sum((point_a[axis] - point_b[axis]) ** 2 for axis in _AXES) <= max_chord**2


def _is_box_within(
    point_col: str, min_col: str, max_col: str, max_chord: float
) -> Column:
    """Check whether the bounding box with these corners is within ``max_chord`` of the point."""
    nearest_coords = (
        least(greatest(f"{point_col}.{axis}", f"{min_col}.{axis}"), f"{max_col}.{axis}")
        for axis in _AXES
    )
    return _is_within(col(point_col), _vector(*nearest_coords), max_chord)
