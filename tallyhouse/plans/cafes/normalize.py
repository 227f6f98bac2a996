"""Normalise raw venue reports and menus into sites, restaurants, managers, tenures and bills.

A *place* is a distinct cafe name, type and location in the reports. A *site* is a valid place whose name has a menu,
and a *restaurant* is a site with one specific menu. Bills and managers join on cafe name, so apply to all its sites.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    sha2,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions import json_values
from tallyhouse.functions.geodesy import point
from tallyhouse.functions.ids import stable_uuid
from tallyhouse.functions.sql import all_not_null_sql
from tallyhouse.operators.joins import join_many_to_many, join_lookup
from tallyhouse.operators.key_set import KeySet
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.updates import (
    first_rejection_reason,
    passes_all_rules_sql,
    union_all,
)
from tallyhouse.plans.cafes.tables import (
    CAFE_TYPES,
    MAX_MANAGER_LENGTH,
    MAX_PHONE_LENGTH,
)
from tallyhouse.session import materialize, repartition_small_scan

SITE_KEY = ["cafe_name", "cafe_type", "longitude", "latitude"]
CONTACT_KEY = ["manager", "manager_phone"]
VENUE_DAY_KEY = ["cafe_name", "report_date"]

# Rejection reasons and their SQL predicates, in priority order.
PLACE_REJECTION_RULES = {
    "missing name": "cafe_name IS NULL",
    "unknown type": f"cafe_type IS NULL OR cafe_type NOT IN {CAFE_TYPES}",
    "missing coordinates": "longitude IS NULL OR latitude IS NULL",
    "impossible coordinates": "longitude NOT BETWEEN -180 AND 180 OR latitude NOT BETWEEN -90 AND 90",
}
MENU_REJECTION_RULES = {
    "missing name": "cafe_name IS NULL",
    "missing menu": "menu IS NULL",
    "not a JSON object": f"NOT {json_values.is_json_object_sql('menu')}",
}
BILL_REJECTION_RULES = {
    "missing name": "cafe_name IS NULL",
    "missing date": "report_date IS NULL",
    "negative bill": "avg_check IS NOT NULL AND avg_check < 0",
}
MANAGER_REJECTION_RULES = {
    "missing value": "manager IS NULL OR manager_phone IS NULL",
    "name too long": f"length(manager) > {MAX_MANAGER_LENGTH}",
    "phone too long": f"length(manager_phone) > {MAX_PHONE_LENGTH}",
}


def get_valid_places(reports: DataFrame) -> DataFrame:
    """Return the distinct places with a name, a known type and valid coordinates."""
    return (
        reports.filter(passes_all_rules_sql(PLACE_REJECTION_RULES))
        .select(SITE_KEY)
        .distinct()
    )


def build_sites(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Return the valid places whose cafe name has a valid menu."""
    menu_flags = (
        repartition_small_scan(menus)
        .groupBy("cafe_name")
        .agg(expr(f"any({passes_all_rules_sql(MENU_REJECTION_RULES)}) AS has_menu"))
    )
    return join_lookup(
        get_valid_places(reports),
        menu_flags.filter("has_menu").select("cafe_name"),
        ["cafe_name"],
        how="inner",
    )


def validate_menus(menus: DataFrame) -> DataFrame:
    """Deduplicate menus and add a rejection ``reason`` to the invalid ones.

    Menus that are equal as JSON values share a ``digest``, and only one of their original strings is kept.
    """
    canonical_menu = when(
        isnull("reason"), json_values.canonicalize_json("menu")
    ).otherwise(col("menu"))
    return (
        repartition_small_scan(menus)
        .withColumn("reason", first_rejection_reason(MENU_REJECTION_RULES))
        .groupBy("cafe_name", "reason", sha2(canonical_menu, 256).alias("digest"))
        .agg(F.min("menu").alias("menu"))
    )


def validate_places(reports: DataFrame, valid_menus: DataFrame) -> DataFrame:
    """Return all distinct places, with a rejection ``reason`` for those that do not qualify as sites."""
    menu_flags = _distinct_cafe_names(valid_menus).withColumn("has_menu", lit(True))
    places = join_lookup(reports.select(SITE_KEY).distinct(), menu_flags, ["cafe_name"])
    return places.withColumn(
        "reason",
        first_rejection_reason(
            {**PLACE_REJECTION_RULES, "no menu": "has_menu IS NULL"}
        ),
    ).drop("has_menu")


def restaurants(sites: DataFrame, valid_menus: DataFrame) -> DataFrame:
    """Join sites to menus on cafe name, returning one restaurant per site and menu."""
    return join_many_to_many(sites, valid_menus, ["cafe_name"]).withColumns(
        {
            "restaurant_uuid": stable_uuid("restaurant", *SITE_KEY, "digest"),
            "location": point("longitude", "latitude"),
        }
    )


def build_daily_bills(reports: DataFrame) -> DataFrame:
    """Return the latest valid ``avg_check`` per cafe name and ``sales_date``. Corrections supersede earlier reports."""
    valid_reports = reports.filter(passes_all_rules_sql(BILL_REJECTION_RULES))
    return get_latest_bills(
        valid_reports.withColumnRenamed("report_date", "sales_date")
    )


def get_latest_bills(bill_versions: DataFrame) -> DataFrame:
    """Return the bill with the highest ``report_id`` for each cafe name and date."""
    by_day = bill_versions.groupBy("cafe_name", "sales_date")
    return by_day.agg(
        max_by("avg_check", "report_id").alias("avg_check"),
        F.max("report_id").alias("report_id"),
    )


def validate_contacts(reports: DataFrame) -> DataFrame:
    """Return the distinct manager and phone pairs, with a rejection ``reason`` for the invalid ones."""
    contacts = reports.groupBy("manager", "manager_phone").agg(
        F.min("report_id").alias("first_report_id")
    )
    return contacts.withColumn(
        "reason", first_rejection_reason(MANAGER_REJECTION_RULES)
    )


def managers(contacts: DataFrame) -> DataFrame:
    """Return one manager per phone, using the name from its earliest valid report."""
    earliest_contacts = first_per_group(
        contacts.filter("reason IS NULL"), ["manager_phone"], ["first_report_id"]
    )
    return earliest_contacts.select(
        stable_uuid("manager", "manager_phone").alias("manager_uuid"),
        "manager",
        "manager_phone",
    )


def get_rejected_contacts(contacts: DataFrame, manager_dim: DataFrame) -> DataFrame:
    """Return the contacts missing from the manager dimension, with the rejection reason."""
    unmatched_contacts = contacts.join(
        manager_dim, ["manager", "manager_phone"], "left_anti"
    )
    return unmatched_contacts.withColumn(
        "reason", coalesce("reason", lit("phone taken"))
    )


def build_assignments(reports: DataFrame, venues: DataFrame) -> DataFrame:
    """Return the first and last report date per cafe name and manager name, for the cafe names in ``venues``."""
    date_ranges = (
        reports.filter(all_not_null_sql("cafe_name", "manager", "report_date"))
        .groupBy("cafe_name", "manager")
        .agg(
            F.min("report_date").alias("date_begin"),
            F.max("report_date").alias("date_end"),
        )
    )
    return join_lookup(
        date_ranges, _distinct_cafe_names(venues), ["cafe_name"], how="inner"
    )


def tenures(
    assignments: DataFrame, restaurant_dim: DataFrame, manager_dim: DataFrame
) -> DataFrame:
    """Add manager and restaurant UUIDs to the assignments.

    Both joins are on name only, so managers or restaurants with the same name share their assignments.
    """
    with_manager = join_many_to_many(
        assignments, manager_dim.select("manager", "manager_uuid"), ["manager"]
    )
    return join_restaurant_uuids(with_manager, restaurant_dim)


def join_restaurant_uuids(df: DataFrame, restaurant_dim: DataFrame) -> DataFrame:
    """Add ``restaurant_uuid`` by joining on cafe name, repeating each row for every matching restaurant."""
    return join_many_to_many(
        df, restaurant_dim.select("cafe_name", "restaurant_uuid"), ["cafe_name"]
    )


def rejected_reports(reports: DataFrame, venues: DataFrame) -> DataFrame:
    """Return the distinct reports that produce no bill for any of the ``venues``, with the rejection reason.

    Unmatched names and corrected days are found from key columns only, to avoid shuffling accepted reports in full.
    """
    valid_reports = reports.filter(passes_all_rules_sql(BILL_REJECTION_RULES))
    venue_names = _distinct_cafe_names(venues)
    unmatched_reports = KeySet(
        join_lookup(
            _distinct_cafe_names(valid_reports),
            venue_names,
            ["cafe_name"],
            how="left_anti",
        )
    ).filter(valid_reports)
    id_bounds = F.min("report_id").alias("first_id"), F.max("report_id").alias(
        "last_id"
    )
    corrected_days = (
        valid_reports.groupBy(VENUE_DAY_KEY)
        .agg(*id_bounds)
        .filter("first_id < last_id")
    )
    corrected_days = materialize(
        join_lookup(corrected_days, venue_names, ["cafe_name"], how="inner")
    )
    candidates = KeySet(corrected_days.select(VENUE_DAY_KEY)).narrow(valid_reports)
    superseded_reports = join_lookup(
        candidates,
        corrected_days,
        VENUE_DAY_KEY,
        how="left_semi",
        also="report_id < last_id",
    )
    rejections = [
        reports.withColumn(
            "reason", first_rejection_reason(BILL_REJECTION_RULES)
        ).filter("reason IS NOT NULL"),
        unmatched_reports.withColumn("reason", lit("no restaurant")),
        superseded_reports.withColumn("reason", lit("superseded")),
    ]
    return union_all(rejections).distinct()


def decisive_reports(reports: DataFrame) -> DataFrame:
    """Compact reports to a subset that yields the same places, managers and tenures, even after adding later reports.

    For each place, manager and phone, keep the reports with the lowest id, the earliest date and the latest date.
    """
    key_columns = [*SITE_KEY, *CONTACT_KEY]
    value_columns = [column for column in reports.columns if column not in key_columns]
    # Use one numeric key, since Spark would sort all reports for a struct min/max. The id only breaks same-day ties.
    with_sort_key = reports.withColumn(
        "moment", unix_date("report_date") * 2**32 + pmod("report_id", 2**32)
    )
    agg_specs = (min_by, "report_id"), (min_by, "moment"), (max_by, "moment")
    boundary_structs = [
        struct([agg_func(column, order_by).alias(column) for column in value_columns])
        for agg_func, order_by in agg_specs
    ]
    boundary_reports = (
        with_sort_key.groupBy(key_columns)
        .agg(array_distinct(array(boundary_structs)).alias("ends"))
        .select(*key_columns, inline("ends"))
    )
    return boundary_reports.filter("report_id IS NOT NULL").select(reports.columns)


def _distinct_cafe_names(df: DataFrame) -> DataFrame:
    return df.select("cafe_name").distinct()
