"""Reports on manager turnover, tenures and moves between venues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, desc, lag, max_by

from tallyhouse.functions import geodesy
from tallyhouse.functions.sql import all_not_null_sql
from tallyhouse.operators.intervals import find_overlapping_pairs
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_previous_row
from tallyhouse.operators.recursion import find_shortest_paths

MANAGER_REPORT_COLUMNS = ["cafe_name", "report_date", "manager_phone"]


def compute_turnover(
    assignments: DataFrame, managers: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` cafe names with the most distinct managers.

    ``assignments`` holds distinct (``cafe_name``, ``manager``) pairs. Managers who share a name are all counted.
    """
    manager_counts = managers.groupBy("manager").count()
    by_cafe = join_lookup(
        assignments, manager_counts, ["manager"], how="inner"
    ).groupBy("cafe_name")
    return (
        by_cafe.agg(F.sum("count").alias("cnt"))
        .orderBy(desc("cnt"), "cafe_name")
        .limit(n)
    )


def compute_stints(reports: DataFrame) -> DataFrame:
    """Group each cafe name's successive report dates with the same manager phone into stints.

    A returning manager starts a new stint. Reports are first deduplicated to the latest per day, which limits each
    window partition to one row per date.
    """
    venue_window = Window.partitionBy("cafe_name").orderBy("report_date")
    is_handover = ~col("manager_phone").eqNullSafe(
        lag("manager_phone").over(venue_window)
    )
    return (
        reports.filter(all_not_null_sql(*MANAGER_REPORT_COLUMNS))
        .groupBy("cafe_name", "report_date")
        .agg(max_by("manager_phone", "report_id").alias("manager_phone"))
        .withColumn("is_handover", is_handover)
        .withColumn("stint_no", count_if("is_handover").over(venue_window).cast("int"))
        .groupBy("cafe_name", "stint_no", "manager_phone")
        .agg(
            F.min("report_date").alias("date_begin"),
            F.max("report_date").alias("date_end"),
            count("*").alias("n_days"),
        )
    )


def find_tenure_overlaps(reports: DataFrame) -> DataFrame:
    """Return each manager phone's pairs of cafe names with overlapping report date ranges, and the overlap period."""
    date_ranges = (
        reports.filter(all_not_null_sql(*MANAGER_REPORT_COLUMNS))
        .groupBy("manager_phone", "cafe_name")
        .agg(
            F.min("report_date").alias("first_day"),
            F.max("report_date").alias("last_day"),
        )
    )
    return (
        find_overlapping_pairs(
            date_ranges, ["manager_phone"], "cafe_name", "first_day", "last_day"
        )
        .selectExpr(
            "manager_phone",
            "least(earlier.cafe_name, later.cafe_name) AS name_1",
            "greatest(earlier.cafe_name, later.cafe_name) AS name_2",
            "later.first_day AS overlap_begin",
            "least(earlier.last_day, later.last_day) AS overlap_end",
        )
        .withColumn("overlap_days", datediff("overlap_end", "overlap_begin") + 1)
    )


def find_moves(reports: DataFrame) -> DataFrame:
    """Return location changes between consecutive reports per manager phone, with the gap in days and metres."""
    valid_reports = reports.filter(
        """manager_phone IS NOT NULL AND report_date IS NOT NULL
           AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"""
    ).select("manager_phone", "report_date", "report_id", "longitude", "latitude")
    return (
        with_previous_row(
            valid_reports, ["manager_phone"], ["report_date", "report_id"]
        )
        .filter("longitude != previous.longitude OR latitude != previous.latitude")
        .select(
            "report_id",
            col("previous.report_id").alias("prev_report_id"),
            "manager_phone",
            datediff("report_date", "previous.report_date").alias("days_between"),
            geodesy.distance(
                "previous.longitude", "previous.latitude", "longitude", "latitude"
            ).alias("distance_m"),
        )
    )


def find_reachable_venues(reports: DataFrame) -> DataFrame:
    """The scope of an audit: the names that reported a negative bill, and all that managers' moves lead to from them.

    A phone moves from one name to another if it signs their reports one after the other. ``hops`` is the fewest moves,
    whatever their dates, and ``seed_name`` the first of the suspect names that is so near.
    """
    manager_reports = reports.filter(all_not_null_sql(*MANAGER_REPORT_COLUMNS)).select(
        *MANAGER_REPORT_COLUMNS, "report_id"
    )
    with_previous = with_previous_row(
        manager_reports, ["manager_phone"], ["report_date", "report_id"]
    )
    seeds = reports.filter("cafe_name IS NOT NULL AND avg_check < 0").selectExpr(
        "cafe_name AS node"
    )
    reachable = find_shortest_paths(
        seeds,
        with_previous.selectExpr("previous.cafe_name AS source", "cafe_name AS target"),
    )
    return reachable.toDF("cafe_name", "hops", "seed_name")
