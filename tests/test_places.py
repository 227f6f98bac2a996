"""Test spatial reports against brute-force results, including synthetic edge-case locations."""

import random

import numpy as np
import pytest

from tallyhouse.operators.nearest import with_nearest_neighbor
from tallyhouse.plans.cafes import expected_sql, places, queries
from tallyhouse.sources.inputs import DISTRICTS
from tests.brute_force import (
    polygon_contains,
    components_of,
    geodesic_lengths,
    site_distances,
)
from tests.helpers import bag, table

SITES_SCHEMA = "cafe_name string, cafe_type string, longitude double, latitude double"

# Allow 1 micrometre at short range and 0.2 mm at antipodal range, due to truncation of Vincenty's series.
TOLERANCE = {"abs": 1e-6, "rel": 1e-11}


def scatter(rng, prefix, count, lon, lat, spread, names=None):
    return {
        (
            f"{prefix}{i % (names or count)}",
            rng.choice(["bar", "bar", "pizzeria"]),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
            min(90.0, lat + rng.uniform(-spread, spread)),
        )
        for i in range(count)
    }


def edge_case_sites():
    """Generate sites that cover spatial edge cases.

    Includes a town, two dense clusters barely within linking distance, many sites at the same coordinates,
    many sites with the same name, and sites near the antimeridian and the North Pole.
    """
    rng = random.Random(6)
    sites = scatter(rng, "town", 300, 0, 45, 0.01) | scatter(rng, "far", 12, 0, 0, 85)
    sites |= scatter(rng, "block", 150, 20, 0, 0.0001) | scatter(
        rng, "next", 150, 20.00108, 0, 0.0001
    )
    sites |= scatter(rng, "mall", 40, 0.001, 45, 0) | scatter(
        rng, "truck", 120, 3, 46, 0.002, names=1
    )
    sites |= scatter(rng, "line", 30, 180, -17, 0.001) | scatter(
        rng, "pole", 10, 0, 89.9995, 0.0004
    )
    sites |= {
        ("pole far side", "bar", 179.0, 89.9998),
        ("alone", "restaurant", 5.0, 5.0),
    }
    return sorted(
        sites
        | {
            ("here", "coffee_shop", 10.0, 10.0),
            ("antipode", "coffee_shop", -170.1, -10.0),
        }
    )


@pytest.fixture(scope="module", params=["awkward", "sample"])
def sites(request, duck):
    return (
        edge_case_sites()
        if request.param == "awkward"
        else duck.sql(expected_sql.SITES).fetchall()
    )


@pytest.fixture(scope="module")
def distances(sites):
    return site_distances(sites)


def expected_competitors(sites, distances):
    competitors = {}
    for site, row in zip(sites, distances):
        candidates = [
            (dist, other[0])
            for dist, other in zip(row, sites)
            if other[0] != site[0] and dist < np.inf
        ]
        dist, name = min(candidates, default=(None, None))
        competitors[site] = (name, dist and pytest.approx(dist, **TOLERANCE))
    return competitors


@pytest.mark.parametrize("metres", [100.0, 30_000.0])
def test_nearby_pairs(spark, sites, distances, metres):
    expected = {}
    for i, j in np.argwhere(distances <= metres):
        if sites[i][0] < sites[j][0]:
            key = (sites[i][1], sites[i][0], sites[j][0])
            expected[key] = min(distances[i, j], expected.get(key, np.inf))
    actual = places.find_nearby_pairs(
        table(spark, SITES_SCHEMA, sites), metres
    ).collect()
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected, **TOLERANCE)


@pytest.mark.parametrize("n_names", [1, 2])
def test_nearby_pairs_with_many_sites_and_few_distinct_names(spark, n_names):
    """Use two interleaved grids with about 20 cm spacing, and move one site closer to its neighbour."""
    grid_sites = spark.range(100_000).selectExpr(
        f"concat('van', id % {n_names}) AS cafe_name",
        "'bar' AS cafe_type",
        "IF(id = 50001, 1e-8, id % 500 * 1e-6) AS longitude",
        "id DIV 500 * 2e-6 AS latitude",
    )
    expected = [("bar", "van0", "van1", pytest.approx(0.00111319, abs=1e-7))]
    assert places.find_nearby_pairs(grid_sites).collect() == expected[: n_names - 1]


def test_nearest_competitor(spark, sites, distances):
    actual = places.find_nearest_competitor(table(spark, SITES_SCHEMA, sites)).collect()
    assert len(actual) == len(sites)
    assert {row[:4]: row[4:] for row in actual} == expected_competitors(
        sites, distances
    )


def test_nearest_competitor_with_many_search_levels(spark, many_tasks):
    sites = edge_case_sites()
    actual = with_nearest_neighbor(
        table(spark, SITES_SCHEMA, sites), ["cafe_type"], "cafe_name", run_length=4
    ).collect()
    assert {row[:4]: row[4:] for row in actual} == expected_competitors(
        sites, site_distances(sites)
    )


def test_clusters(spark, sites, distances):
    edges = [(i, j) for i, j in np.argwhere(distances <= 100) if i < j] + [
        (i, i) for i in range(len(sites))
    ]
    expected = [
        (*sites[i], min(sites[j][0] for j in cluster), len(cluster))
        for cluster in components_of(edges)
        for i in cluster
    ]
    assert bag(places.cluster_sites(table(spark, SITES_SCHEMA, sites))) == bag(expected)


@pytest.mark.parametrize("gap, sizes", [(99.99, {200}), (100.01, {100})])
def test_dense_clusters_merge_only_if_closest_sites_are_within_threshold(
    spark, gap, sizes
):
    degrees_per_metre = 1 / 111_319.490793
    offsets = [-0.3 * i for i in range(100)] + [gap + 0.3 * i for i in range(100)]
    sites = [
        (f"s{i}", "bar", 30 + metres * degrees_per_metre, 0.0)
        for i, metres in enumerate(offsets)
    ]
    assert {
        row.cluster_size
        for row in places.cluster_sites(table(spark, SITES_SCHEMA, sites)).collect()
    } == sizes


@pytest.mark.parametrize("shared_points", [True, False])
def test_closest_pair(spark, sites, shared_points):
    if not shared_points:
        sites = list({site[1:]: site for site in sites}.values())
    distances = site_distances(sites)
    ties = np.argwhere(distances == distances.min())
    expected = min((*sorted([sites[i][0], sites[j][0]]), sites[i][1]) for i, j in ties)
    actual = places.closest_pair(table(spark, SITES_SCHEMA, sites)).collect()
    assert actual == [(*expected, pytest.approx(distances.min(), **TOLERANCE))]


def test_closest_pair_handles_no_pair_and_same_name(spark):
    unpaired_sites = [("a", "bar", 0.0, 0.0), ("b", "pizzeria", 0.001, 0.0)]
    assert (
        places.closest_pair(table(spark, SITES_SCHEMA, unpaired_sites)).collect() == []
    )
    actual = places.closest_pair(
        table(spark, SITES_SCHEMA, [*unpaired_sites, ("a", "bar", 90.0, 0.0)])
    ).collect()
    assert actual == [("a", "a", "bar", pytest.approx(10_018_754.171, abs=1e-3))]


def test_districts_exclude_edges_vertices_and_holes(spark):
    def make_square(low, high):
        return [(low, low), (high, low), (high, high), (low, high), (low, low)]

    concave_ring = [
        (0, -1),
        *((x / 2, 3 if x % 2 else 0.5) for x in range(9)),
        (4, -1),
        (0, -1),
    ]
    polygons = {
        1: [
            make_square(-2, 2),
            make_square(-1, 1)[::-1],
            make_square(-0.5, 0.5),
            make_square(3, 4),
        ],
        2: [concave_ring],
        3: [[(0, -3), (3, 0), (0, 3), (-3, 0), (0, -3)]],
        4: [[(-180, -90), (180, -90), (180, 90), (-180, -90)]],
        5: [make_square(0.249, 0.251)],
        6: None,
        7: [],
    }
    sites = [("s", "bar", x / 4, y / 4) for x in range(-13, 18) for y in range(-13, 18)]
    expected = []
    for site in sites:
        matches = [
            (key, f"d{key}")
            for key, rings in polygons.items()
            if polygon_contains(rings, *site[2:])
        ]
        expected += [(*site, *district) for district in matches or [(None, None)]]
    districts = table(
        spark, DISTRICTS, [(key, f"d{key}", rings) for key, rings in polygons.items()]
    )
    assert bag(
        places.join_sites_to_districts(table(spark, SITES_SCHEMA, sites), districts)
    ) == bag(expected)


def test_manager_moves(spark, data_dir, duck):
    moves = duck.sql(expected_sql.MOVE_ENDPOINTS).fetchall()
    expected = dict(
        zip(
            (move[:4] for move in moves),
            geodesic_lengths(*np.array([move[4:] for move in moves]).T),
        )
    )
    actual = queries.manager_moves(spark, data_dir).collect()
    assert len(actual) == len(moves)
    assert {row[:4]: row[4] for row in actual} == pytest.approx(expected, **TOLERANCE)
