"""Warehouse table definitions for car sales."""

from tallyhouse.sources.inputs import CAR_SALES_RAW
from tallyhouse.sources.spec import Field, TableSpec, plain_fields

# Maximum string lengths for the normalized tables.
MAX_NAME_LENGTH = 20
MAX_SURNAME_LENGTH = 40
PHONE_LENGTH = 40
MAX_ORIGIN_LENGTH = 40
MAX_LABEL_PART_LENGTH = 20

PRICE_TYPE = "decimal(9,2)"

STAGING = TableSpec("staging", CAR_SALES_RAW.fields, primary_key=["id"])
LANDED_SALES = TableSpec(
    "landed_sales", [Field("file_name", "string"), *CAR_SALES_RAW.fields]
)
# Each ingestion target has its own log of loaded files and its own quarantine table.
STAGED_FILES = TableSpec(
    "staged_files",
    plain_fields(
        file_path="string",
        file_name="string",
        n_valid="bigint",
        n_invalid="bigint",
        total_price="decimal(28,5)",
    ),
    primary_key=["file_path"],
)
LANDED_FILES = TableSpec("landed_files", STAGED_FILES.fields, primary_key=["file_path"])

BUYERS = TableSpec(
    "buyers",
    [
        Field("buyer_id", "bigint"),
        Field("name", "string", required=True, max_length=MAX_NAME_LENGTH),
        Field("surname", "string", required=True, max_length=MAX_SURNAME_LENGTH),
        Field("phone", "string", required=True, max_length=PHONE_LENGTH),
        Field("sale_id", "bigint", required=True),
    ],
    primary_key=["buyer_id"],
    unique=[["phone"]],
    bucketed_by="buyer_id",
)
COLORS = TableSpec(
    "colors",
    [
        Field("color_id", "bigint"),
        Field("color", "string", required=True, max_length=MAX_LABEL_PART_LENGTH),
    ],
    primary_key=["color_id"],
    unique=[["color"]],
)
ORIGINS = TableSpec(
    "origins",
    [
        Field("origin_id", "bigint"),
        Field("origin", "string", max_length=MAX_ORIGIN_LENGTH),
    ],
    primary_key=["origin_id"],
    unique=[["origin"]],
)
CARS = TableSpec(
    "cars",
    [
        Field("car_id", "bigint"),
        Field("brand", "string", required=True, max_length=MAX_LABEL_PART_LENGTH),
        Field("model", "string", required=True, max_length=MAX_LABEL_PART_LENGTH),
        Field("gasoline_consumption", "decimal(3,1)"),
        Field("origin_id", "bigint", required=True, parent=ORIGINS),
        Field("n_descriptions", "bigint"),
    ],
    primary_key=["car_id"],
    unique=[["brand", "model"]],
)
PURCHASES = TableSpec(
    "purchases",
    [
        Field("purchase_id", "bigint"),
        Field("sale_id", "bigint", required=True),
        Field("buyer_id", "bigint", required=True, parent=BUYERS),
        Field("car_id", "bigint", required=True, parent=CARS),
        Field("color_id", "bigint", required=True, parent=COLORS),
        Field("sale_date", "date", required=True),
        Field("price", PRICE_TYPE, required=True),
        Field("discount", "int"),
    ],
    primary_key=["purchase_id"],
    unique=[["car_id", "buyer_id", "sale_date", "color_id"]],
    bucketed_by="buyer_id",
)
CURATED = (BUYERS, COLORS, ORIGINS, CARS, PURCHASES)

# Distinct car descriptions in the staged sales, with counts so that an updated sale can be retracted.
DESCRIPTIONS = TableSpec(
    "descriptions",
    plain_fields(
        auto="string",
        gasoline_consumption="decimal(3,1)",
        origin="string",
        first_sale_id="bigint",
        n_sales="bigint",
    ),
    nullable_key=["auto", "gasoline_consumption", "origin"],
)
CHANGE_LOG = TableSpec(
    "change_log",
    [
        *plain_fields(
            delivery="int",
            table_name="string",
            action="string",
            row_id="bigint",
            sale_id="bigint",
        ),
        *plain_fields(
            name="string",
            surname="string",
            phone="string",
            brand="string",
            model="string",
            color="string",
        ),
        *plain_fields(gasoline_consumption="decimal(3,1)", origin="string"),
        *plain_fields(sale_date="date", price=PRICE_TYPE, discount="int"),
    ],
)

ALL_BUYERS = TableSpec(
    "all_buyers",
    plain_fields(
        buyer_id="bigint",
        name="string",
        surname="string",
        phone="string",
        first_batch="int",
        n_sales="bigint",
    ),
    primary_key=["buyer_id"],
    unique=[["name", "surname", "phone"]],
)

REJECTED_LINES = TableSpec(
    "rejected_lines",
    plain_fields(file_name="string", line_text="string", reason="string"),
)
UNLANDED_LINES = TableSpec("unlanded_lines", REJECTED_LINES.fields)
# ``sale_ids`` is the XOR of a person's sale IDs, so any sale can be retracted. With one sale left, it equals that ID.
REJECTED_BUYERS = TableSpec(
    "rejected_buyers",
    plain_fields(
        name="string",
        surname="string",
        phone="string",
        n_sales="bigint",
        sale_ids="bigint",
        reason="string",
    ),
    nullable_key=["name", "surname", "phone"],
)
REJECTED_COLORS = TableSpec(
    "rejected_colors",
    plain_fields(color="string", reason="string"),
    nullable_key=["color"],
)
REJECTED_ORIGINS = TableSpec(
    "rejected_origins",
    plain_fields(origin="string", reason="string"),
    nullable_key=["origin"],
)
REJECTED_DESCRIPTIONS = TableSpec(
    "rejected_descriptions",
    plain_fields(
        auto="string",
        gasoline_consumption="decimal(3,1)",
        origin="string",
        first_sale_id="bigint",
        reason="string",
    ),
    nullable_key=DESCRIPTIONS.nullable_key,
)
LOST_SALES = TableSpec(
    "lost_sales",
    plain_fields(sale_id="bigint", reason="string"),
    primary_key=["sale_id"],
)
QUARANTINES = (
    REJECTED_BUYERS,
    REJECTED_COLORS,
    REJECTED_ORIGINS,
    REJECTED_DESCRIPTIONS,
    LOST_SALES,
)

FUEL_COVERAGE = TableSpec(
    "fuel_coverage",
    plain_fields(n_sales="bigint", n_with_fuel="bigint", share="decimal(3,2)"),
)
BRAND_YEAR_PRICE = TableSpec(
    "brand_year_price",
    plain_fields(brand="string", sale_year="int", avg_price=PRICE_TYPE),
)
MONTHLY_PRICE = TableSpec(
    "monthly_price",
    plain_fields(sale_month="int", sale_year="int", avg_price=PRICE_TYPE),
)
PER_BUYER = TableSpec(
    "per_buyer", plain_fields(person="string", cars="string"), primary_key=["person"]
)
LIST_PRICE_RANGE = TableSpec(
    "list_price_range",
    plain_fields(origin="string", max_price="decimal(18,2)", min_price="decimal(18,2)"),
)
BUYERS_BY_PREFIX = TableSpec(
    "buyers_by_prefix", plain_fields(persons_from_usa_count="bigint")
)
REPORTS = (
    FUEL_COVERAGE,
    BRAND_YEAR_PRICE,
    MONTHLY_PRICE,
    PER_BUYER,
    LIST_PRICE_RANGE,
    BUYERS_BY_PREFIX,
)

# Pre-aggregated purchases for the price reports. The table grows with models and months, not with sales volume.
PRICE_SUMMARY = TableSpec(
    "price_summary",
    [
        *plain_fields(
            car_id="bigint",
            sale_month="date",
            discount="int",
            n_rows="bigint",
            n_price="bigint",
        ),
        *plain_fields(
            sum_price="decimal(28,2)", min_price=PRICE_TYPE, max_price=PRICE_TYPE
        ),
    ],
    nullable_key=["car_id", "sale_month", "discount"],
)

PRICE_MODEL = TableSpec(
    "price_model",
    plain_fields(
        grouping="string", label="string", log_price="double", growth_per_day="double"
    ),
)
PRICE_MODEL_ERRORS = TableSpec(
    "price_model_errors",
    plain_fields(n_sales="bigint", model_error="double", baseline_error="double"),
)
