"""Nearest neighbour search with no distance limit.

No single grid resolution suits both dense clusters and isolated points, so the search uses a packed R-tree. Points are
sorted along a space-filling curve and split into equal-sized leaf nodes, which are grouped into parent nodes, each
with a bounding box. Every point descends the tree with one join per level, pruning the nodes that lie beyond its
current distance bound. The cost per point is independent of point density.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, least, lit, struct, when

from tallyhouse.functions import geodesy
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.proximity import first_two_per_point, pair_distance
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.session import materialize, get_shuffle_partitions

NODE_CAPACITY = 32
MIN_POINTS_PER_TASK = 2000


def with_nearest_neighbor(
    points: DataFrame,
    group_cols: Sequence[str],
    name_col: str,
    run_length: int = NODE_CAPACITY,
) -> DataFrame:
    """Add the ``nearest_name`` and ``distance_m`` of the nearest point in the same group with a different name.

    Ties are broken by ascending name, and both columns are null if the group has no other name. ``points`` must be
    distinct and have a valid ``longitude`` and ``latitude``. The input is read twice.
    """
    ordered_df = with_row_number(
        first_two_per_point(points, group_cols, name_col),
        "serial",
        [*group_cols, "curve"],
        start=0,
    )
    point_struct = struct(col(name_col).alias("name"), "longitude", "latitude", *"xyz")
    targets_df = ordered_df.select(
        *group_cols, expr(f"serial DIV {run_length} AS run"), point_struct.alias("b")
    )
    n_points = ordered_df.count()
    levels = _build_tree_levels(targets_df, group_cols, n_points, run_length)

    query_df = _with_initial_bound(
        ordered_df.select(*group_cols, "serial", point_struct.alias("a")),
        group_cols,
        run_length,
    )
    # Tree traversal is compute-heavy per byte, so Spark's size-based partitioning would create too few tasks.
    query_df = query_df.repartition(
        min(
            get_shuffle_partitions(points.sparkSession),
            n_points // MIN_POINTS_PER_TASK + 1,
        ),
        "serial",
    )
    query_df = query_df.withColumn(
        "run", expr(f"serial DIV {run_length ** (len(levels) + 1)}")
    )
    for bbox_df in reversed(levels):
        query_df = _descend_tree_level(query_df, bbox_df, group_cols, run_length)

    candidates_df = (
        join_lookup(query_df, targets_df, [*group_cols, "run"], how="inner")
        .filter(
            expr("a.name != b.name")
            & (geodesy.chord_distance("a", "b") <= col("bound"))
        )
        .select(
            *group_cols,
            "serial",
            "a",
            col("b.name").alias("nearest_name"),
            pair_distance().alias("distance_m"),
        )
    )
    nearest_df = first_per_group(
        candidates_df, ["serial"], ["distance_m", "nearest_name"]
    )
    return _join_neighbor_results(points, nearest_df, group_cols, name_col)


def _build_tree_levels(
    targets_df: DataFrame, group_cols: Sequence[str], n_points: int, run_length: int
) -> list[DataFrame]:
    """Build the node bounding boxes for each level, leaves first, until a level fits under a single root node."""
    dimensions = ("name", *"xyz")
    bbox_df = targets_df.selectExpr(
        *group_cols,
        "run",
        *(f"b.{dim} AS {agg}_{dim}" for agg in ("min", "max") for dim in dimensions),
    )
    bbox_aggs = [
        expr(f"{agg}({agg}_{dim}) AS {agg}_{dim}")
        for agg in ("min", "max")
        for dim in dimensions
    ]
    levels = [materialize(bbox_df.groupBy(*group_cols, "run").agg(*bbox_aggs))]
    while run_length ** (len(levels) + 1) < n_points:
        levels.append(
            levels[-1]
            .groupBy(*group_cols, expr(f"run DIV {run_length} AS run"))
            .agg(*bbox_aggs)
        )
    return levels


def _with_initial_bound(
    query_df: DataFrame, group_cols: Sequence[str], run_length: int
) -> DataFrame:
    """Add ``bound``, an upper bound on the nearest neighbour's chord distance, from adjacent points on the curve."""
    window = Window.partitionBy(
        *group_cols, expr(f"serial DIV {run_length**2}")
    ).orderBy("serial")
    offsets = {"before": 1, "two_before": 2, "after": -1, "two_after": -2}
    chord_distances = (
        when(expr(f"{neighbor}.name != a.name"), geodesy.chord_distance("a", neighbor))
        for neighbor in offsets
    )
    return (
        query_df.withColumns(
            {
                neighbor: lag("a", offset).over(window)
                for neighbor, offset in offsets.items()
            }
        )
        .select(
            *query_df.columns,
            least(*chord_distances, lit(2 * geodesy.EQUATORIAL_RADIUS)).alias("bound"),
        )
        .withColumn("bound", geodesy.max_candidate_chord(col("bound")))
    )


def _descend_tree_level(
    query_df: DataFrame, bbox_df: DataFrame, group_cols: Sequence[str], run_length: int
) -> DataFrame:
    """Expand each query point's nodes to the children that may contain its nearest neighbour, and tighten its bound."""
    children_df = bbox_df.withColumns(
        {"part": col("run"), "run": expr(f"run DIV {run_length}")}
    )
    min_distance = geodesy.vector_length(
        "greatest(min_{axis} - a.{axis}, a.{axis} - max_{axis}, 0)"
    )
    max_distance = geodesy.vector_length(
        "greatest(max_{axis} - a.{axis}, a.{axis} - min_{axis})"
    )
    upper_bound = least("bound", geodesy.max_candidate_chord(max_distance))
    return (
        join_lookup(query_df, children_df, [*group_cols, "run"], how="inner")
        .withColumn("gap", min_distance)
        .filter("gap <= bound AND NOT (min_name = a.name AND max_name = a.name)")
        .select(
            *group_cols,
            "serial",
            "a",
            "gap",
            col("part").alias("run"),
            upper_bound.alias("bound"),
        )
        .withColumn("bound", F.min("bound").over(Window.partitionBy("serial")))
        .filter("gap <= bound")
        .drop("gap")
    )


def _join_neighbor_results(
    points: DataFrame, nearest_df: DataFrame, group_cols: Sequence[str], name_col: str
) -> DataFrame:
    """Join the results to all rows. Later names at a location reuse the second name's result: the first name there."""
    result_struct = struct(col("a.name").alias("seeker"), "nearest_name", "distance_m")
    point_results_df = nearest_df.groupBy(*group_cols, "a.longitude", "a.latitude").agg(
        F.min(result_struct).alias("_first"), F.max(result_struct).alias("_second")
    )
    row_result = expr(f"IF(`{name_col}` = _first.seeker, _first, _second)")
    joined_df = join_lookup(
        points, point_results_df, [*group_cols, "longitude", "latitude"]
    ).withColumn("_own", row_result)
    return joined_df.select(*points.columns, "_own.nearest_name", "_own.distance_m")
