"""Jobs that load and publish the restaurant tables.

``run``, ``run_delivery`` and ``load_incremental`` are complete jobs; other ``load_`` steps write to an open release.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.sql import sql_name, table_name
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.key_set import KeySet, filter_by_keys
from tallyhouse.operators.updates import (
    flatten_changes,
    first_rejection_reason,
    passes_all_rules_sql,
    split_valid_and_rejected,
    union_all,
)
from tallyhouse.plans.cafes import bills, managers, menus, normalize, places, tables
from tallyhouse.plans.totals import control_totals
from tallyhouse.session import configure_session, materialize, run_concurrently
from tallyhouse.sources.catalog import create_or_alter_view, register_tables
from tallyhouse.sources.inputs import (
    CAFE_MENUS,
    CAFE_SALES_RAW,
    DISTRICTS,
    input_path,
    read_checked_input,
)
from tallyhouse.sources.warehouse import Release, Snapshot, Warehouse

NAMESPACE = "cafes"
TOP_THREE_VIEW = "top_three_by_type"

# The column summed for each output's control total.
CONTROL_COLUMNS = {
    "daily_bills": "avg_check",
    TOP_THREE_VIEW: "avg_check",
    "yearly_change": "year_avg",
    "priciest_pizza": "price",
    "manager_turnover": "cnt",
    "largest_menu": "cnt",
    "district_extremes": "cnt",
}


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Rebuild the normalised tables and the reports from the raw feeds, and return control totals.

    Everything is published in one release, after the constraints have been checked. The tables, reports and
    top-three view are then registered in the catalog under ``namespace``. The incremental load state is also reset.
    """
    reports, raw_menus, districts = (
        read_checked_input(spark, input_folder, spec)
        for spec in (CAFE_SALES_RAW, CAFE_MENUS, DISTRICTS)
    )
    with Warehouse(spark, output_folder).release() as release:
        release.forget(tables.RECEIVED_REPORTS, tables.DECISIVE_REPORTS)
        load_all(release, reports, raw_menus)
        write_reports(release, districts)
        release.check(*tables.CURATED)
    register_tables(release, namespace, [*tables.CURATED, *tables.REPORTS])

    outputs = {
        spec.name: release.read(spec) for spec in (*tables.CURATED, *tables.REPORTS)
    }
    outputs[TOP_THREE_VIEW] = define_top_three_view(spark, namespace)
    return control_totals(outputs, CONTROL_COLUMNS, scale=2)


def run_delivery(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Run ``load_incremental`` on the reports and menus in an input folder, and return control totals."""
    reports, raw_menus = (
        read_checked_input(spark, input_folder, spec)
        for spec in (CAFE_SALES_RAW, CAFE_MENUS)
    )
    snapshot = load_incremental(
        Warehouse(spark, output_folder), reports, raw_menus, namespace
    )
    return control_totals(
        {spec.name: snapshot.read(spec) for spec in tables.CURATED},
        CONTROL_COLUMNS,
        scale=2,
    )


def load_incremental(
    warehouse: Warehouse,
    reports: DataFrame,
    raw_menus: DataFrame,
    namespace: str = NAMESPACE,
) -> Snapshot:
    """Merge new reports into the four curated tables, and register the tables in ``namespace``.

    The curated and quarantine tables then match a full load of all received reports and the given menus, with UUIDs
    unchanged. Only changed rows are written and validated, so reloading the same reports writes nothing.

    Dimensions and tenures are derived from the small ``decisive_reports`` subset. History is reprocessed only for the
    days in the new reports, and for cafe names that gain or lose a restaurant. Reports and bills are stored sorted by
    venue, so repeated values compress well and are aggregated before a shuffle, regardless of the number of venues.
    """
    with warehouse.release(patch=True) as release:
        is_initial_load = not release.has(tables.RECEIVED_REPORTS)
        unseen_reports = release.unseen(
            reports, "report_id", tables.RECEIVED_REPORTS, order=normalize.VENUE_DAY_KEY
        )
        new_reports = release.append(tables.RECEIVED_REPORTS, unseen_reports).result()
        compacted_reports = materialize(
            normalize.decisive_reports(
                release.read(tables.DECISIVE_REPORTS).unionByName(new_reports)
            )
        )
        run_concurrently(
            release.spark,
            lambda: release.sync(tables.DECISIVE_REPORTS, compacted_reports),
            lambda: load_dimensions(release, compacted_reports, raw_menus),
        )
        received_reports = release.read(tables.RECEIVED_REPORTS)
        run_concurrently(
            release.spark,
            lambda: load_tenures(release, compacted_reports),
            lambda: load_bills(
                release,
                received_reports,
                None if is_initial_load else _get_affected_days(release, new_reports),
            ),
        )
        release.check(*tables.CURATED)
    register_tables(release, namespace, tables.CURATED)
    return release


def load_all(release: Release, reports: DataFrame, raw_menus: DataFrame) -> None:
    """Rebuild the four normalised tables and their quarantine tables."""
    load_dimensions(release, reports, raw_menus)
    run_concurrently(
        release.spark,
        lambda: load_bills(release, reports),
        lambda: load_tenures(release, reports),
    )


def load_dimensions(release: Release, reports: DataFrame, raw_menus: DataFrame) -> None:
    run_concurrently(
        release.spark,
        lambda: load_restaurants(release, reports, raw_menus),
        lambda: load_managers(release, reports),
    )


def load_restaurants(
    release: Release, reports: DataFrame, raw_menus: DataFrame
) -> None:
    valid_menus, rejected_menus = split_valid_and_rejected(
        materialize(normalize.validate_menus(raw_menus))
    )
    release.sync(tables.REJECTED_MENUS, rejected_menus)
    sites, rejected_places = split_valid_and_rejected(
        materialize(normalize.validate_places(reports, valid_menus))
    )
    release.sync(tables.REJECTED_PLACES, rejected_places)
    release.sync(tables.RESTAURANTS, normalize.restaurants(sites, valid_menus))


def load_managers(release: Release, reports: DataFrame) -> None:
    contacts = materialize(normalize.validate_contacts(reports))
    accepted_managers = normalize.managers(contacts)
    release.sync(tables.MANAGERS, accepted_managers)
    release.sync(
        tables.REJECTED_MANAGERS,
        normalize.get_rejected_contacts(contacts, accepted_managers),
    )


def load_tenures(release: Release, reports: DataFrame) -> None:
    """Load the manager tenures. Restaurants and managers must be loaded first."""
    restaurants = release.read(tables.RESTAURANTS)
    assignments = normalize.build_assignments(reports, restaurants)
    release.sync(
        tables.TENURES,
        normalize.tenures(assignments, restaurants, release.read(tables.MANAGERS)),
    )


def load_bills(
    release: Release, reports: DataFrame, days: KeySet | None = None
) -> None:
    """Load the daily bills and rejected reports. Restaurants must be loaded first.

    If ``days`` is given, only those (``cafe_name``, ``report_date``) keys are loaded.
    """
    restaurants, reports, bill_keys = (
        release.read(tables.RESTAURANTS),
        filter_by_keys(days, reports),
        None,
    )
    if days:
        reports = materialize(reports)
        deleted_restaurants = flatten_changes(
            release.changes(tables.RESTAURANTS)
        ).filter("action = 'delete'")
        venue_dates = reports.selectExpr(
            "cafe_name", "report_date AS sales_date"
        ).filter("sales_date IS NOT NULL")
        bill_keys = KeySet(
            normalize.join_restaurant_uuids(
                venue_dates, union_all([restaurants, deleted_restaurants])
            ).select(tables.DAILY_BILLS.key)
        )
    daily_bills = normalize.join_restaurant_uuids(
        normalize.build_daily_bills(reports), restaurants
    )
    run_concurrently(
        release.spark,
        lambda: release.sync(
            tables.DAILY_BILLS,
            daily_bills.sortWithinPartitions(tables.DAILY_BILLS.key),
            bill_keys,
        ),
        lambda: release.sync(
            tables.REJECTED_REPORTS,
            normalize.rejected_reports(reports, restaurants),
            days,
        ),
    )


def write_reports(release: Release, districts: DataFrame) -> None:
    """Write the yearly snapshot and the five other reports from the stored tables."""
    restaurants = read_restaurants(release)
    sites = restaurants.select(normalize.SITE_KEY).distinct()
    venue_menus = restaurants.select("cafe_name", "menu").distinct()
    assignments = read_tenures(release).select("cafe_name", "manager").distinct()
    yearly_change = bills.yearly_change(
        release.read(tables.DAILY_BILLS), restaurants, "restaurant_uuid"
    )
    release.replace(tables.YEARLY_CHANGE, yearly_change)
    release.replace(
        tables.MANAGER_TURNOVER,
        managers.compute_turnover(assignments, release.read(tables.MANAGERS)),
    )
    release.replace(tables.PRICIEST_PIZZA, menus.priciest_pizza(venue_menus, sites))
    run_concurrently(
        release.spark,
        lambda: release.replace(
            tables.LARGEST_MENU, menus.largest_menu(venue_menus, sites)
        ),
        lambda: release.replace(tables.CLOSEST_PAIR, places.closest_pair(sites)),
        lambda: release.replace(
            tables.DISTRICT_EXTREMES, places.district_extremes(sites, districts)
        ),
    )


def read_restaurants(snapshot: Snapshot) -> DataFrame:
    """Read the stored restaurants, flattening ``location`` into ``longitude`` and ``latitude``."""
    return snapshot.read(tables.RESTAURANTS).selectExpr(
        "restaurant_uuid",
        "cafe_name",
        "cafe_type",
        "location.lon AS longitude",
        "location.lat AS latitude",
        "menu",
    )


def read_tenures(snapshot: Snapshot) -> DataFrame:
    """Read the stored tenures by cafe name and manager.

    Restaurants with the same name have identical tenures, so only one restaurant per name is joined.
    """
    by_name = snapshot.read(tables.RESTAURANTS).groupBy("cafe_name")
    name_lookup = by_name.agg(F.min("restaurant_uuid").alias("restaurant_uuid"))
    with_cafe_name = join_lookup(
        snapshot.read(tables.TENURES), name_lookup, ["restaurant_uuid"], how="inner"
    )
    with_manager = join_lookup(
        with_cafe_name, snapshot.read(tables.MANAGERS), ["manager_uuid"], how="inner"
    )
    return with_manager.select(
        "cafe_name", "manager", "manager_phone", "date_begin", "date_end"
    )


def define_top_three_view(spark: SparkSession, namespace: str) -> DataFrame:
    """Define and return the view of the top three venues per type, over the tables registered in ``namespace``."""
    view = table_name(namespace, TOP_THREE_VIEW)
    source_tables = (
        table_name(namespace, spec.name)
        for spec in (tables.DAILY_BILLS, tables.RESTAURANTS)
    )
    create_or_alter_view(
        spark, view, bills.top_by_type_sql(*source_tables, "restaurant_uuid")
    )
    return spark.table(view)


def define_raw_top_three_view(
    spark: SparkSession, input_folder: str, view: str = TOP_THREE_VIEW
) -> DataFrame:
    """Define and return a temporary top-three view over the raw feeds, so new reports appear without a load."""
    reports, raw_menus = (
        f"parquet.{sql_name(input_path(input_folder, spec))}"
        for spec in (CAFE_SALES_RAW, CAFE_MENUS)
    )
    daily_bills_sql = f"""(
        SELECT cafe_name, max_by(avg_check, report_id) AS avg_check FROM {reports}
        WHERE {passes_all_rules_sql(normalize.BILL_REJECTION_RULES)}
        GROUP BY cafe_name, report_date)"""
    venues_sql = f"""(
        SELECT * FROM (SELECT DISTINCT cafe_name, cafe_type FROM {reports} WHERE {passes_all_rules_sql(normalize.PLACE_REJECTION_RULES)})
        JOIN (SELECT DISTINCT cafe_name FROM {raw_menus} WHERE {passes_all_rules_sql(normalize.MENU_REJECTION_RULES)})
        USING (cafe_name))"""
    view_sql = bills.top_by_type_sql(daily_bills_sql, venues_sql, "cafe_name")
    configure_session(spark).sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {sql_name(view)} AS {view_sql}"
    )
    return spark.table(sql_name(view))


def refresh_yearly_change(
    warehouse: Warehouse, reports: DataFrame, raw_menus: DataFrame, namespace: str
) -> DataFrame:
    """Atomically replace and return the stored yearly report. Later reports are excluded until the next refresh."""
    yearly_change = bills.yearly_change(
        normalize.build_daily_bills(reports),
        normalize.build_sites(reports, raw_menus),
        "cafe_name",
    )
    with warehouse.release() as release:
        release.replace(tables.YEARLY_CHANGE, yearly_change)
    register_tables(release, namespace, [tables.YEARLY_CHANGE])
    return release.read(tables.YEARLY_CHANGE)


def update_live_bills(release: Release, reports: DataFrame) -> None:
    """Upsert new reports into the live daily bills, and recompute only the affected yearly means.

    The highest ``report_id`` per venue and day is kept regardless of arrival order, so duplicates and replayed batches
    have no effect.
    """
    invalid_reports = reports.withColumn(
        "reason", first_rejection_reason(normalize.BILL_REJECTION_RULES)
    ).filter("reason IS NOT NULL")
    release.append(
        tables.REJECTED_REPORTS,
        release.unseen(invalid_reports, "report_id", tables.REJECTED_REPORTS),
    )

    changed_bills = current_bills = materialize(normalize.build_daily_bills(reports))
    if release.has(tables.LIVE_DAILY_BILLS):
        year_col = F.year("sales_date").alias("year")
        affected_keys = changed_bills.select("cafe_name", year_col).distinct()
        years = [year for (year,) in affected_keys.select("year").distinct().collect()]
        year_predicate = " OR ".join(
            f"sales_date BETWEEN make_date({year}, 1, 1) AND make_date({year}, 12, 31)"
            for year in years
        )
        stored_bills = release.read(tables.LIVE_DAILY_BILLS).filter(
            year_predicate or "false"
        )
        stored_bills = stored_bills.select("*", year_col).join(
            affected_keys, affected_keys.columns, "left_semi"
        )
        current_bills = materialize(
            normalize.get_latest_bills(
                stored_bills.drop("year").unionByName(changed_bills)
            )
        )
        changed_bills = current_bills.join(changed_bills, "report_id", "left_semi")
    release.upsert(tables.LIVE_DAILY_BILLS, changed_bills)
    release.upsert(tables.LIVE_YEARLY_BILLS, bills.compute_yearly_means(current_bills))


def _get_affected_days(release: Release, new_reports: DataFrame) -> KeySet:
    inserted_or_deleted = flatten_changes(release.changes(tables.RESTAURANTS)).filter(
        "action != 'update'"
    )
    historical_reports = KeySet(inserted_or_deleted.select("cafe_name")).filter(
        release.read(tables.RECEIVED_REPORTS)
    )
    return KeySet(
        new_reports.unionByName(historical_reports).select("cafe_name", "report_date")
    )
