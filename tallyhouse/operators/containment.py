"""Point-in-polygon join, treating degrees as planar coordinates.

A polygon is an array of closed rings of ``lon`` and ``lat``. It contains a point that lies inside an odd number of
rings and on no boundary (the even-odd rule). This handles holes and multipolygons for any ring orientation and order.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, expr, lit

from tallyhouse.operators.joins import join_lookup

# Grid resolutions in cells per degree, finest first. Each polygon is indexed on the first grid where it spans few
# cells, so a large polygon produces no more rows than a small one.
GRID_RESOLUTIONS = (256.0, 32.0, 4.0, 0.5, 0.0625)
MAX_CELLS_ACROSS = 8

# Polygon edges are bucketed into latitude bands, so that a point is tested only against the edges in its band.
EDGES_PER_BAND = 4
MAX_BANDS = 1024


def join_points_in_polygons(
    points: DataFrame, polygons: DataFrame, polygon_id_col: str, geometry_col: str
) -> DataFrame:
    """Return one row per point and containing polygon, with the point's columns and the polygon's id.

    ``points`` must have ``longitude`` and ``latitude`` columns. Both joins are equi-joins, and neither copies a whole
    geometry onto a point's row.
    """
    bbox_df = _with_bounding_box(
        polygons.select(polygon_id_col, col(geometry_col).alias("_rings"))
    )
    cell_exprs = {
        "_column": expr("floor(longitude * _grid)"),
        "_row": expr("floor(latitude * _grid)"),
    }
    point_cells_df = points.withColumn(
        "_grid", explode(lit(list(GRID_RESOLUTIONS)))
    ).withColumns(cell_exprs)
    candidates_df = (
        join_lookup(
            point_cells_df,
            _explode_grid_cells(bbox_df),
            ["_grid", "_column", "_row"],
            how="inner",
        )
        .filter(
            "longitude > _west AND longitude < _east AND latitude > _south AND latitude < _north"
        )
        .select(*points.columns, polygon_id_col, expr(_band("latitude")).alias("_band"))
    )

    cross_product = (
        "((e.x2 - e.x1) * (latitude - e.y1) - (e.y2 - e.y1) * (longitude - e.x1))"
    )
    crosses_east_ray = f"(e.y1 > latitude) != (e.y2 > latitude) AND ({cross_product} > 0) = (e.y2 > e.y1)"
    is_on_edge = f"""
        (longitude - e.x1) * (longitude - e.x2) <= 0 AND (latitude - e.y1) * (latitude - e.y2) <= 0 AND {cross_product} = 0"""
    return (
        join_lookup(
            candidates_df,
            _explode_edges_by_band(bbox_df, polygon_id_col),
            [polygon_id_col, "_band"],
            how="inner",
        )
        .filter(
            f"size(filter(_edges, e -> {crosses_east_ray})) % 2 = 1 AND NOT exists(_edges, e -> {is_on_edge})"
        )
        .drop("_band", "_edges")
    )


def _with_bounding_box(polygons: DataFrame) -> DataFrame:
    return (
        polygons.withColumn("_vertices", expr("flatten(array_compact(_rings))"))
        .selectExpr(
            *polygons.columns,
            "greatest(array_min(_vertices.lon), -181) AS _west",
            "least(array_max(_vertices.lon), 181) AS _east",
            "greatest(array_min(_vertices.lat), -91) AS _south",
            "least(array_max(_vertices.lat), 91) AS _north",
            f"least(size(_vertices) DIV {EDGES_PER_BAND}, {MAX_BANDS}) AS _bands",
        )
        .filter(
            "_rings IS NOT NULL AND _bands > 0 AND _west < _east AND _south < _north"
        )
    )


def _explode_grid_cells(bbox_df: DataFrame) -> DataFrame:
    extent = "greatest(_east - _west, _north - _south)"
    when_clauses = " ".join(
        f"WHEN {extent} * {resolution}D <= {MAX_CELLS_ACROSS} THEN {resolution}D"
        for resolution in GRID_RESOLUTIONS[:-1]
    )
    return (
        bbox_df.drop("_rings")
        .withColumn(
            "_grid", expr(f"CASE {when_clauses} ELSE {GRID_RESOLUTIONS[-1]}D END")
        )
        .withColumn(
            "_column",
            expr("explode(sequence(floor(_west * _grid), floor(_east * _grid)))"),
        )
        .withColumn(
            "_row",
            expr("explode(sequence(floor(_south * _grid), floor(_north * _grid)))"),
        )
    )


def _explode_edges_by_band(bbox_df: DataFrame, polygon_id_col: str) -> DataFrame:
    edge_sql = "struct(vertex.lon AS x1, vertex.lat AS y1, get(_ring, i + 1).lon AS x2, get(_ring, i + 1).lat AS y2)"
    return (
        bbox_df.withColumn("_ring", explode("_rings"))
        .withColumn(
            "_edge", expr(f"explode(transform(_ring, (vertex, i) -> {edge_sql}))")
        )
        .filter("(_edge.x1 + _edge.y1 + _edge.x2 + _edge.y2) IS NOT NULL")
        .withColumn(
            "_band",
            expr(f"explode(sequence({_band('_edge.y1')}, {_band('_edge.y2')}))"),
        )
        .groupBy(polygon_id_col, "_band")
        .agg(collect_list("_edge").alias("_edges"))
    )


def _band(latitude: str) -> str:
    return f"floor(least(greatest(({latitude} - _south) / (_north - _south), 0), 1) * _bands)"
