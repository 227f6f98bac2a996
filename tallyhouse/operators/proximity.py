"""Find pairs of nearby points using a grid index instead of a cross join.

Points must have a valid ``longitude`` and ``latitude``, and are compared only within the same ``group_cols`` group.
Grid cells are cubes in Earth-centred (ECEF) space. Chord distance never exceeds surface distance, so no pair is missed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    struct,
    xxhash64,
)

from tallyhouse.functions import geodesy
from tallyhouse.operators.joins import join_many_to_many, join_lookup
from tallyhouse.operators.ordering import with_previous_row
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.updates import union_all
from tallyhouse.session import materialize

# Number of points sampled per cube when comparing two names. A cube with more points is subdivided into
# CUBE_SPLIT ** 3 cubes, stopping at the latest when the cube size is below the coordinate precision.
PROBE_POINTS = 4
CUBE_SPLIT = 4
SMALLEST_CUBE_METRES = 1e-10


def pair_distance(at_most: float = math.inf) -> Column:
    """Return the distance between ``a`` and ``b``, skipping the iterative formula for pairs known to be close."""
    if at_most <= geodesy.SHORT_RANGE_METRES:
        return geodesy.chord_to_surface_distance(geodesy.chord_distance("a", "b"))
    return geodesy.distance("a.longitude", "a.latitude", "b.longitude", "b.latitude")


def ordered_names(name_col: str) -> list[Column]:
    """Return the names of ``a`` and ``b`` in ascending order, as ``name_1`` and ``name_2``."""
    pair_cols = (f"a.{name_col}", f"b.{name_col}")
    return [least(*pair_cols).alias("name_1"), greatest(*pair_cols).alias("name_2")]


def with_ecef_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(geodesy.to_ecef("longitude", "latitude"))


def first_two_per_point(
    points: DataFrame, group_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Keep the first two rows by name at each location.

    No other row at that location can be selected by a search that breaks ties by name. Adds ECEF coordinates and a
    Z-order index, ``curve``.
    """
    location_cols = [*group_cols, "longitude", "latitude"]
    top_two_df = top_n_per_group(
        points.select(*location_cols, name_col), location_cols, [name_col], 2
    ).drop("place")
    return with_ecef_coordinates(top_two_df).withColumn(
        "curve", geodesy.z_order_index("longitude", "latitude")
    )


def find_pairs_within_chord(
    ecef_df: DataFrame, group_cols: Sequence[str], max_chord: float
) -> DataFrame:
    """Return each pair of rows within ``max_chord`` in ``x``, ``y``, ``z`` space once, as the structs ``a`` and ``b``.

    The rows must be distinct, and are read more than once.
    """
    other_cols = [
        column for column in ecef_df.columns if column not in (*group_cols, *"xyz")
    ]
    point_struct = struct(*"xyz", *other_cols)

    def cube_index_sql(coordinate: str) -> str:
        return f"floor(({coordinate}) / {2 * max_chord}D)"

    # Each pair is found from the row with the smaller x, so there is no need to search in the negative x direction.
    query_df = ecef_df.select(*group_cols, point_struct.alias("a"))
    for axis, lower_offset in zip("xyz", (0, max_chord, max_chord)):
        cube_range_sql = f"explode(sequence({cube_index_sql(f'a.{axis} - {lower_offset}D')}, {cube_index_sql(f'a.{axis} + {max_chord}D')}))"
        query_df = query_df.withColumn(f"_cube_{axis}", expr(cube_range_sql))
    cube_exprs = {f"_cube_{axis}": expr(cube_index_sql(f"b.{axis}")) for axis in "xyz"}
    indexed_df = ecef_df.select(*group_cols, point_struct.alias("b")).withColumns(
        cube_exprs
    )
    pairs_df = join_many_to_many(query_df, indexed_df, [*group_cols, *cube_exprs])
    return pairs_df.filter(
        (geodesy.chord_distance("a", "b") <= max_chord) & expr("a < b")
    ).select(*group_cols, "a", "b")


def find_name_pairs_within_distance(
    points: DataFrame, group_cols: Sequence[str], name_col: str, radius_m: float
) -> DataFrame:
    """Return ``name_1``, ``name_2`` and minimum ``distance_m`` for each pair of names with points within ``radius_m``.

    The join pairs each name's cubes rather than its points. A sample from each cube gives an upper bound, exact if it
    covers all points. Cubes with more points are subdivided only while their bounding boxes are closer than that bound.
    """
    ecef_df = materialize(
        with_ecef_coordinates(points.withColumnRenamed(name_col, "name"))
    )
    pair_keys = [*group_cols, "name_1", "name_2"]
    bbox_distance = geodesy.vector_length(
        "greatest(one.min_{axis} - two.max_{axis}, two.min_{axis} - one.max_{axis}, 0)"
    )
    cube_size = 2 * radius_m
    cubes_df = _aggregate_by_cube(ecef_df, group_cols, cube_size)
    query_df = cubes_df.select(*group_cols, struct("*").alias("one"))
    for axis in "xyz":
        bounds_sql = f"floor((one.min_{axis} - {radius_m}D) / {cube_size}D), floor((one.max_{axis} + {radius_m}D) / {cube_size}D)"
        query_df = query_df.withColumn(axis, expr(f"explode(sequence({bounds_sql}))"))
    indexed_df = cubes_df.select(*group_cols, "cube.*", struct("*").alias("two"))
    pairs_df = join_many_to_many(query_df, indexed_df, [*group_cols, *"xyz"]).filter(
        expr("one.name < two.name") & (bbox_distance <= radius_m)
    )
    pairs_df = pairs_df.selectExpr(
        *group_cols, "one.name AS name_1", "two.name AS name_2", "one", "two"
    )
    prior_results = []

    while True:
        samples_df = pairs_df.withColumn("a", explode("one.points")).withColumn(
            "b", explode("two.points")
        )
        samples_df = samples_df.filter(geodesy.chord_distance("a", "b") <= radius_m)
        samples_df = samples_df.select(
            *pair_keys, pair_distance(at_most=radius_m).alias("distance_m")
        )
        nearest_df = (
            union_all([*prior_results, samples_df])
            .groupBy(pair_keys)
            .agg(F.min("distance_m").alias("distance_m"))
        )
        if cube_size < SMALLEST_CUBE_METRES or cubes_df.filter("is_full").isEmpty():
            return nearest_df.filter(col("distance_m") <= radius_m)

        prior_results = [materialize(nearest_df)]
        cube_size = cube_size / CUBE_SPLIT
        may_be_nearer = (bbox_distance <= radius_m) & ~(
            bbox_distance >= col("distance_m")
        ).eqNullSafe(True)
        unresolved_df = join_lookup(
            pairs_df.filter("one.is_full OR two.is_full"), prior_results[0], pair_keys
        ).filter(may_be_nearer)
        unresolved_df = materialize(
            unresolved_df.selectExpr(
                *pair_keys, "distance_m", "one.cube AS cube_1", "two.cube AS cube_2"
            )
        )
        parents_df = union_all(
            unresolved_df.selectExpr(
                *group_cols, f"name_{suffix} AS name", f"cube_{suffix} AS parent"
            )
            for suffix in "12"
        )
        ecef_df = ecef_df.withColumn("parent", _cube(cube_size * CUBE_SPLIT))
        ecef_df = materialize(
            join_lookup(
                ecef_df,
                parents_df.distinct(),
                [*group_cols, "name", "parent"],
                how="left_semi",
            )
        )
        cubes_df = _aggregate_by_cube(ecef_df, [*group_cols, "parent"], cube_size)
        pairs_df = unresolved_df
        for suffix, alias in (("1", "one"), ("2", "two")):
            children_df = cubes_df.selectExpr(
                *group_cols,
                f"name AS name_{suffix}",
                f"parent AS cube_{suffix}",
                f"struct(*) AS {alias}",
            )
            pairs_df = join_lookup(
                pairs_df,
                children_df,
                [*group_cols, f"name_{suffix}", f"cube_{suffix}"],
                how="inner",
            )
        pairs_df = pairs_df.filter(may_be_nearer).select(*pair_keys, "one", "two")


def closest_pair(
    points: DataFrame, group_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Return the single closest pair of ``points`` that share a group, as ``name_1``, ``name_2`` and ``distance_m``.

    Points must be distinct; ties are broken by ascending name. Neighbours on a space-filling curve give an upper bound
    so tight that a cube of that size holds few points at any density. The grid index then finds all pairs within it.
    """
    ecef_df = materialize(first_two_per_point(points, group_cols, name_col))
    lagged_df = with_previous_row(
        ecef_df, group_cols, ["curve", "longitude", "latitude", name_col]
    )
    neighbors_df = lagged_df.withColumn("own", struct(*"xyz"))
    upper_bound = (
        neighbors_df.agg(F.min(geodesy.chord_distance("own", "previous"))).first()[0]
        or 0.0
    )

    pairs_df = find_pairs_within_chord(
        ecef_df, group_cols, geodesy.max_candidate_chord(upper_bound)
    )
    distances_df = pairs_df.select(
        *ordered_names(name_col),
        *group_cols,
        pair_distance(at_most=upper_bound).alias("distance_m"),
    )
    return distances_df.orderBy("distance_m", "name_1", "name_2", *group_cols).limit(1)


def _cube(cube_size: float) -> Column:
    return struct(*(floor(col(axis) / cube_size).alias(axis) for axis in "xyz"))


def _aggregate_by_cube(
    ecef_df: DataFrame, group_cols: Sequence[str], cube_size: float
) -> DataFrame:
    """Return the bounding box, sampled ``points`` and ``is_full`` flag (more points than sampled) per name and cube."""
    cube_keys = [*group_cols, "name", "cube"]
    indexed_df = ecef_df.withColumn("cube", _cube(cube_size))
    bbox_aggs = (
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for axis in "xyz"
        for agg in ("min", "max")
    )
    bbox_df = indexed_df.groupBy(cube_keys).agg(
        (count("*") > PROBE_POINTS).alias("is_full"), *bbox_aggs
    )
    grouped_samples = top_n_per_group(
        indexed_df, cube_keys, [xxhash64(*"xyz")], PROBE_POINTS
    ).groupBy(cube_keys)
    samples_df = grouped_samples.agg(
        collect_list(struct(*"xyz", "longitude", "latitude")).alias("points")
    )
    return materialize(bbox_df.join(samples_df, cube_keys))
