"""Spatial reports on sites: district containment and proximity to other sites of the same type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dense_rank, desc

from tallyhouse.functions.numeric import rounded_ratio
from tallyhouse.operators import proximity
from tallyhouse.operators.clustering import with_cluster
from tallyhouse.operators.containment import join_points_in_polygons
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.nearest import with_nearest_neighbor
from tallyhouse.operators.ranking import filter_min_max_rows
from tallyhouse.plans.cafes.bills import compute_yearly_totals
from tallyhouse.plans.cafes.normalize import SITE_KEY
from tallyhouse.session import materialize

NEARBY_RADIUS_METRES = 100.0


def join_sites_to_districts(sites: DataFrame, districts: DataFrame) -> DataFrame:
    """Left join each site to every district that contains it. Unmatched sites appear once, with null districts."""
    sites = materialize(sites)
    return sites.join(
        _with_district_name(_match_districts(sites, districts), districts),
        SITE_KEY,
        "left",
    )


def district_extremes(sites: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the district names with the most and fewest sites, including ties, ordered by count descending.

    Districts with no sites are excluded.
    """
    site_districts = _with_district_name(_match_districts(sites, districts), districts)
    site_counts = materialize(
        site_districts.groupBy("district_name").agg(count("*").alias("cnt"))
    )
    return filter_min_max_rows(site_counts, "cnt").orderBy(desc("cnt"), "district_name")


def rank_districts_by_mean_bill(
    sites: DataFrame, districts: DataFrame, bills: DataFrame
) -> DataFrame:
    """Rank districts by mean bill within each type and year. Each site contributes all bills for its cafe name.

    Sites and bills are both aggregated by cafe name before the join. Each window partition has one row per district.
    """
    site_counts = (
        _match_districts(sites, districts)
        .groupBy("cafe_name", "cafe_type", "district_id")
        .count()
    )
    yearly_totals = compute_yearly_totals(bills, "cafe_name").filter("n_bills > 0")
    rank_window = Window.partitionBy("cafe_type", "year_sales").orderBy(
        desc("avg_check")
    )
    return (
        site_counts.join(yearly_totals, "cafe_name")
        .groupBy("district_id", "cafe_type", "year_sales")
        .agg(
            F.sum("count").alias("n_sites"),
            rounded_ratio("sum(total * count)", "sum(n_bills * count)").alias(
                "avg_check"
            ),
        )
        .withColumn("district_rank", dense_rank().over(rank_window))
    )


def closest_pair(sites: DataFrame) -> DataFrame:
    """Return the closest pair of same-type sites across all types."""
    return proximity.closest_pair(sites, ["cafe_type"], "cafe_name")


def find_nearby_pairs(
    sites: DataFrame, radius_metres: float = NEARBY_RADIUS_METRES
) -> DataFrame:
    """Return pairs of cafe names with same-type sites at most ``radius_metres`` apart, and their minimum distance."""
    return proximity.find_name_pairs_within_distance(
        sites, ["cafe_type"], "cafe_name", radius_metres
    )


def find_nearest_competitor(sites: DataFrame) -> DataFrame:
    """Return each site's nearest neighbour with the same type and a different name, with no distance limit."""
    nearest = with_nearest_neighbor(materialize(sites), ["cafe_type"], "cafe_name")
    return nearest.withColumnRenamed("nearest_name", "rival_name")


def cluster_sites(
    sites: DataFrame, radius_metres: float = NEARBY_RADIUS_METRES
) -> DataFrame:
    """Return each site with its cluster's name (the minimum ``cafe_name``) and size.

    A cluster is a connected component of same-type sites, linking those within ``radius_metres`` of each other.
    """
    clustered = materialize(with_cluster(sites, ["cafe_type"], radius_metres))
    clusters = clustered.groupBy("cluster").agg(
        F.min("cafe_name").alias("cluster_name"), count("*").alias("cluster_size")
    )
    return join_lookup(clustered, clusters, ["cluster"], how="inner").drop("cluster")


def _match_districts(sites: DataFrame, districts: DataFrame) -> DataFrame:
    return join_points_in_polygons(sites, districts, "district_id", "district_geom")


def _with_district_name(matches: DataFrame, districts: DataFrame) -> DataFrame:
    return join_lookup(
        matches,
        districts.select("district_id", "district_name"),
        ["district_id"],
        how="inner",
    )
