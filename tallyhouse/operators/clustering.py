"""Single-linkage spatial clustering without enumerating point pairs.

A dense area has quadratically many linked pairs. Instead, space is divided into cubes small enough that all points in
a cube are linked. Clustering then reduces to finding the cubes linked by at least one pair of points and computing the
connected components of that much smaller graph.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tallyhouse.functions import geodesy
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.proximity import (
    find_pairs_within_chord,
    with_ecef_coordinates,
)
from tallyhouse.operators.updates import union_all
from tallyhouse.session import materialize

# Maximum number of times a cube is halved, which resolves links to within two millionths of the distance threshold.
MAX_SUBDIVISIONS = 20
SUBDIVISIONS_PER_PASS = 2

# Boxes with at most this many points are subdivided to the finest level in a single pass.
SMALL_BOX_POINTS = 24


def with_cluster(
    points: DataFrame, by: Sequence[str], max_distance: float
) -> DataFrame:
    """Add a ``cluster`` id shared by points in a group that are connected by links of at most ``max_distance`` metres.

    ``points`` must have a valid ``longitude`` and ``latitude``.
    """
    if not 0 < max_distance <= geodesy.SHORT_RANGE_METRES:
        raise ValueError(
            f"A hop must be between 0 and {geodesy.SHORT_RANGE_METRES} metres"
        )
    max_chord = (
        2 * geodesy.MEAN_RADIUS * math.sin(max_distance / (2 * geodesy.MEAN_RADIUS))
    )
    finest_side = max_chord / math.sqrt(3) / 2**MAX_SUBDIVISIONS
    finest_key = struct(
        *by, *(floor(col(axis) / finest_side).alias(axis) for axis in "xyz")
    )
    ecef_points = materialize(
        with_ecef_coordinates(points).withColumn("_finest", finest_key)
    )

    cubes = materialize(
        _compute_bounding_boxes(ecef_points, by, MAX_SUBDIVISIONS).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    components = connected_components(
        _find_linked_cubes(ecef_points, cubes, by, max_chord)
    )
    clusters = cubes.join(components, "node", "left").selectExpr(
        "key AS _cube", "coalesce(component, node) AS cluster"
    )
    keyed_points = ecef_points.withColumn(
        "_cube", _coarsen_cube_key("_finest", by, MAX_SUBDIVISIONS)
    )
    return join_lookup(keyed_points, clusters, ["_cube"], how="inner").select(
        *points.columns, "cluster"
    )


def _coarsen_cube_key(key: str, by: Sequence[str], n_levels: int) -> Column:
    """Return the key of the enclosing cube ``n_levels`` above the given one. Each level doubles the side length."""
    indexes = (shiftright(f"{key}.{axis}", n_levels).alias(axis) for axis in "xyz")
    return struct(*(f"{key}.{column}" for column in by), *indexes)


def _compute_bounding_boxes(
    ecef_points: DataFrame, by: Sequence[str], level: int
) -> DataFrame:
    """Return the points' bounding box and a representative point (``witness``) for each occupied cube at ``level``."""
    extents = (
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in "xyz"
    )
    representative = struct(
        *(expr(f"min_by({axis}, xxhash64(x, y, z)) AS {axis}") for axis in "xyz")
    )
    cubes = ecef_points.groupBy(_coarsen_cube_key("_finest", by, level).alias("key"))
    return cubes.agg(
        count("*").alias("n_points"), representative.alias("witness"), *extents
    )


def _find_linked_cubes(
    ecef_points: DataFrame, cubes: DataFrame, by: Sequence[str], max_chord: float
) -> DataFrame:
    """Return the (``source``, ``target``) cube pairs that have points within ``max_chord`` of each other.

    Two boxes are linked if their representative points are in range, and pruned if the gap between the boxes is too
    wide. Only unresolved pairs are subdivided and checked again.
    """
    centre = {axis: expr(f"(min_{axis} + max_{axis}) / 2") for axis in "xyz"}
    centres = cubes.select("*", *(f"key.{column}" for column in by)).withColumns(centre)
    pairs = find_pairs_within_chord(centres, by, 2 * max_chord).selectExpr(
        "a.node AS source", "b.node AS target", "a", "b"
    )
    gap = geodesy.vector_length(
        "greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)"
    )

    links, level = [], MAX_SUBDIVISIONS
    while True:
        pairs = materialize(pairs.filter(gap <= max_chord))
        links.append(
            pairs.filter(
                geodesy.chord_distance("a.witness", "b.witness") <= max_chord
            ).select("source", "target")
        )
        unresolved = pairs.join(links[-1].distinct(), ["source", "target"], "left_anti")
        max_points = (
            unresolved.agg(expr("max(greatest(a.n_points, b.n_points))")).first()[0]
            if level
            else None
        )
        if max_points is None:
            return union_all(links)
        n_levels = level if max_points <= SMALL_BOX_POINTS else SUBDIVISIONS_PER_PASS
        level -= n_levels
        pairs = _subdivide_box_pairs(
            unresolved, _compute_bounding_boxes(ecef_points, by, level), by, n_levels
        )


def _subdivide_box_pairs(
    pairs: DataFrame, child_boxes: DataFrame, by: Sequence[str], n_levels: int
) -> DataFrame:
    """Expand each pair of boxes into all pairs of their child boxes. The fan-out per box is bounded."""
    by_parent = child_boxes.select(
        _coarsen_cube_key("key", by, n_levels), struct(*child_boxes.columns)
    )
    pairs = pairs.selectExpr("source", "target", "a.key AS a_whole", "b.key AS b_whole")
    for side in "ab":
        pairs = join_lookup(
            pairs, by_parent.toDF(f"{side}_whole", side), [f"{side}_whole"], how="inner"
        )
    return pairs.select("source", "target", "a", "b")
