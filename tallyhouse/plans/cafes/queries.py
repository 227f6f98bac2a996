"""Entry points that run the restaurant jobs and reports on an input directory. Jobs write to a trial warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.comparison import register_comparisons
from tallyhouse.operators.joins import join_lookup
from tallyhouse.plans.cafes import (
    bills,
    corrections,
    jobs,
    managers,
    menus,
    normalize,
    places,
    revisions,
    tables,
)
from tallyhouse.session import new_run_folder, repartition_small_scan
from tallyhouse.sources.catalog import register_tables
from tallyhouse.sources.inputs import CAFE_MENUS, CAFE_SALES_RAW, DISTRICTS, read_input
from tallyhouse.sources.warehouse import Warehouse

TRIAL_NAMESPACE = f"trial_{jobs.NAMESPACE}"

# Filter for the reports in the first yearly snapshot, and the target date of the bill forecast.
FIRST_SNAPSHOT_FILTER = "received_at < TIMESTAMP_NTZ '2022-02-01 00:00:00'"
FORECAST_DAY = date(2024, 7, 1)
# Filter for the reports in the initial load. The remaining reports are loaded incrementally.
FIRST_DELIVERY_FILTER = "received_at < TIMESTAMP_NTZ '2024-01-01 00:00:00'"


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end and return its control totals."""
    return jobs.run(spark, data_dir, new_run_folder(spark, "cafes"), TRIAL_NAMESPACE)


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four normalized tables and return the daily bills joined to their restaurants."""
    with Warehouse.trial(spark, "cafes").release() as release:
        jobs.load_all(
            release, _read_reports(spark, data_dir), _read_menus(spark, data_dir)
        )
        release.check(*tables.CURATED)
    register_tables(release, TRIAL_NAMESPACE, tables.CURATED)
    daily_bills = join_lookup(
        release.read(tables.DAILY_BILLS),
        jobs.read_restaurants(release),
        ["restaurant_uuid"],
        how="inner",
    )
    return daily_bills.select(
        "restaurant_uuid", *normalize.SITE_KEY, "sales_date", "avg_check"
    )


def delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial and an incremental load of the four tables and return every row with its change status."""
    warehouse = Warehouse.trial(spark, "cafe-refresh")
    reports = _read_reports(spark, data_dir)
    before, after = (
        jobs.load_incremental(
            warehouse,
            reports.filter(batch_filter),
            _read_menus(spark, data_dir),
            TRIAL_NAMESPACE,
        )
        for batch_filter in (FIRST_DELIVERY_FILTER, f"NOT {FIRST_DELIVERY_FILTER}")
    )
    return revisions.compare_snapshots(before, after)


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the restaurant dimension."""
    with Warehouse.trial(spark, "cafe-restaurants").release() as release:
        jobs.load_restaurants(
            release, _read_reports(spark, data_dir), _read_menus(spark, data_dir)
        )
        release.check(tables.RESTAURANTS)
    return jobs.read_restaurants(release)


def manager_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the manager dimension, deduplicated by phone number."""
    with Warehouse.trial(spark, "cafe-managers").release() as release:
        jobs.load_managers(release, _read_reports(spark, data_dir))
        release.check(tables.MANAGERS)
    return release.read(tables.MANAGERS)


def manager_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tenures and both dimensions, and return the tenures by venue name and manager."""
    reports = _read_reports(spark, data_dir)
    with Warehouse.trial(spark, "cafe-tenures").release() as release:
        jobs.load_dimensions(release, reports, _read_menus(spark, data_dir))
        jobs.load_tenures(release, reports)
        release.check(tables.TENURES)
    return jobs.read_tenures(release)


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report that gives no restaurant a bill, with the reason."""
    return normalize.rejected_reports(
        _read_reports(spark, data_dir), _read_sites(spark, data_dir)
    ).select("report_id", "reason")


def top_three_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define and return a view of the top three venues of each type by mean bill."""
    return jobs.define_raw_top_three_view(spark, data_dir)


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each venue's yearly mean bill and its year-over-year change."""
    warehouse = Warehouse.trial(spark, "cafe-yearly")
    return jobs.refresh_yearly_change(
        warehouse,
        _read_reports(spark, data_dir),
        _read_menus(spark, data_dir),
        TRIAL_NAMESPACE,
    )


def yearly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the yearly means as of the first snapshot, refresh them, and return the differences."""
    warehouse = Warehouse.trial(spark, "cafe-yearly")
    reports = _read_reports(spark, data_dir)
    raw_menus = _read_menus(spark, data_dir)
    initial_report = jobs.refresh_yearly_change(
        warehouse, reports.filter(FIRST_SNAPSHOT_FILTER), raw_menus, TRIAL_NAMESPACE
    )
    return bills.compare_yearly_reports(
        initial_report,
        jobs.refresh_yearly_change(warehouse, reports, raw_menus, TRIAL_NAMESPACE),
    )


def bill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's linear bill trend and forecast."""
    return bills.fit_linear_trend(
        normalize.build_daily_bills(_read_reports(spark, data_dir)), FORECAST_DAY
    )


def bill_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of reported bills per venue type and year."""
    return bills.estimate_percentiles(_read_reports(spark, data_dir))


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL comparison functions and compare each corrected report with the one it replaces."""
    register_comparisons(spark)
    return corrections.compare_corrections(_read_reports(spark, data_dir))


def manager_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three venues by number of distinct managers."""
    reports = _read_reports(spark, data_dir)
    assignments = normalize.build_assignments(reports, _read_sites(spark, data_dir))
    return managers.compute_turnover(
        assignments, normalize.managers(normalize.validate_contacts(reports))
    )


def manager_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's history as continuous stints per manager."""
    return managers.compute_stints(_read_reports(spark, data_dir))


def tenure_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the managers with overlapping tenures at two venues."""
    return managers.find_tenure_overlaps(_read_reports(spark, data_dir))


def venue_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """The venues that managers' moves lead to from those that reported a negative bill."""
    return managers.find_reachable_venues(_read_reports(spark, data_dir))


def manager_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distances managers travel between reporting locations."""
    return managers.find_moves(_read_reports(spark, data_dir))


def menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all menus into a single price list."""
    return menus.build_price_list(repartition_small_scan(_read_menus(spark, data_dir)))


def largest_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venues with the most pizzas on the menu."""
    valid_menus = normalize.validate_menus(_read_menus(spark, data_dir)).filter(
        "reason IS NULL"
    )
    return menus.largest_menu(
        valid_menus, normalize.get_valid_places(_read_reports(spark, data_dir))
    )


def priciest_pizza(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most expensive pizza at each venue that sells pizza."""
    return menus.priciest_pizza(
        repartition_small_scan(_read_menus(spark, data_dir)),
        normalize.get_valid_places(_read_reports(spark, data_dir)),
    )


def closest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two closest venues of the same type."""
    return places.closest_pair(_read_sites(spark, data_dir))


def nearby_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of nearby venues of the same type."""
    return places.find_nearby_pairs(_read_sites(spark, data_dir))


def nearest_rival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's nearest neighbor of the same type."""
    return places.find_nearest_competitor(_read_sites(spark, data_dir))


def site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of venues close enough to compete with each other."""
    return places.cluster_sites(_read_sites(spark, data_dir))


def site_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each venue to the districts that contain it."""
    return places.join_sites_to_districts(
        _read_sites(spark, data_dir), read_input(spark, data_dir, DISTRICTS)
    )


def district_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts with the most and the fewest venues."""
    return places.district_extremes(
        _read_sites(spark, data_dir), read_input(spark, data_dir, DISTRICTS)
    )


def district_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by mean bill for each venue type and year."""
    daily_bills = normalize.build_daily_bills(_read_reports(spark, data_dir))
    return places.rank_districts_by_mean_bill(
        _read_sites(spark, data_dir),
        read_input(spark, data_dir, DISTRICTS),
        daily_bills,
    )


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, CAFE_SALES_RAW)


def _read_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, CAFE_MENUS)


def _read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.build_sites(
        _read_reports(spark, data_dir), _read_menus(spark, data_dir)
    )
