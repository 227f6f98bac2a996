"""Warehouse table definitions for the restaurant chain."""

from tallyhouse.functions.geodesy import POINT_TYPE
from tallyhouse.sources.inputs import CAFE_MENUS, CAFE_SALES_RAW
from tallyhouse.sources.spec import Field, TableSpec, plain_fields

# Allowed venue types, and maximum string lengths for the manager table.
CAFE_TYPES = ("coffee_shop", "restaurant", "bar", "pizzeria")
MAX_MANAGER_LENGTH = 40
MAX_PHONE_LENGTH = 20

MONEY_TYPE = "decimal(18,2)"

RESTAURANTS = TableSpec(
    "restaurants",
    [
        Field("restaurant_uuid", "string", is_uuid=True),
        Field("cafe_name", "string", required=True),
        Field("cafe_type", "string", required=True, allowed=CAFE_TYPES),
        Field("location", POINT_TYPE, required=True),
        Field("menu", "string", required=True),
    ],
    primary_key=["restaurant_uuid"],
    checks={"on_earth": "abs(location.lon) <= 180 AND abs(location.lat) <= 90"},
)
MANAGERS = TableSpec(
    "managers",
    [
        Field("manager_uuid", "string", is_uuid=True),
        Field("manager", "string", required=True, max_length=MAX_MANAGER_LENGTH),
        Field("manager_phone", "string", required=True, max_length=MAX_PHONE_LENGTH),
    ],
    primary_key=["manager_uuid"],
    unique=[["manager_phone"]],
)
TENURES = TableSpec(
    "tenures",
    [
        Field("restaurant_uuid", "string", parent=RESTAURANTS),
        Field("manager_uuid", "string", parent=MANAGERS),
        Field("date_begin", "date", required=True),
        Field("date_end", "date", required=True),
    ],
    primary_key=["restaurant_uuid", "manager_uuid"],
    checks={"date_order": "date_end >= date_begin"},
)
DAILY_BILLS = TableSpec(
    "daily_bills",
    [
        Field("restaurant_uuid", "string", parent=RESTAURANTS),
        Field("sales_date", "date"),
        Field("avg_check", MONEY_TYPE),
    ],
    primary_key=["restaurant_uuid", "sales_date"],
    checks={"avg_check": "avg_check >= 0"},
)
CURATED = (RESTAURANTS, MANAGERS, TENURES, DAILY_BILLS)

REJECTED_PLACES = TableSpec(
    "rejected_places",
    plain_fields(
        cafe_name="string",
        cafe_type="string",
        longitude="double",
        latitude="double",
        reason="string",
    ),
    nullable_key=["cafe_name", "cafe_type", "longitude", "latitude"],
)
REJECTED_MANAGERS = TableSpec(
    "rejected_managers",
    plain_fields(
        manager="string",
        manager_phone="string",
        first_report_id="bigint",
        reason="string",
    ),
    nullable_key=["manager", "manager_phone"],
)
REJECTED_MENUS = CAFE_MENUS.quarantine(
    "rejected_menus", nullable_key=["cafe_name", "menu"]
)
REJECTED_REPORTS = CAFE_SALES_RAW.quarantine(
    "rejected_reports", nullable_key=["report_id"]
)
QUARANTINES = (REJECTED_PLACES, REJECTED_MANAGERS, REJECTED_MENUS, REJECTED_REPORTS)

# Incremental load state: all deduplicated reports, and the small subset that determines the dimensions and tenures.
RECEIVED_REPORTS = TableSpec(
    "received_reports", CAFE_SALES_RAW.fields, primary_key=["report_id"]
)
DECISIVE_REPORTS = TableSpec(
    "decisive_reports", CAFE_SALES_RAW.fields, primary_key=["report_id"]
)

YEARLY_CHANGE = TableSpec(
    "yearly_change",
    plain_fields(
        year_sales="int",
        cafe_name="string",
        cafe_type="string",
        year_avg=MONEY_TYPE,
        prev_year=MONEY_TYPE,
        pct_change="decimal(24,2)",
    ),
    primary_key=["year_sales", "cafe_name", "cafe_type"],
)
MANAGER_TURNOVER = TableSpec(
    "manager_turnover", plain_fields(cafe_name="string", cnt="bigint")
)
LARGEST_MENU = TableSpec("largest_menu", plain_fields(cafe_name="string", cnt="bigint"))
PRICIEST_PIZZA = TableSpec(
    "priciest_pizza",
    plain_fields(cafe_name="string", category="string", pizza="string", price="int"),
)
CLOSEST_PAIR = TableSpec(
    "closest_pair",
    plain_fields(
        name_1="string", name_2="string", cafe_type="string", distance_m="double"
    ),
)
DISTRICT_EXTREMES = TableSpec(
    "district_extremes", plain_fields(district_name="string", cnt="bigint")
)
REPORTS = (
    YEARLY_CHANGE,
    MANAGER_TURNOVER,
    LARGEST_MENU,
    PRICIEST_PIZZA,
    CLOSEST_PAIR,
    DISTRICT_EXTREMES,
)

LIVE_DAILY_BILLS = TableSpec(
    "live_daily_bills",
    plain_fields(
        cafe_name="string", sales_date="date", avg_check=MONEY_TYPE, report_id="bigint"
    ),
    primary_key=["cafe_name", "sales_date"],
)
LIVE_YEARLY_BILLS = TableSpec(
    "live_yearly_bills",
    plain_fields(
        cafe_name="string", year_sales="int", n_days="bigint", year_avg=MONEY_TYPE
    ),
    primary_key=["cafe_name", "year_sales"],
)
