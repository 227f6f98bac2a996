"""Rules for normalizing staged sales into buyers, colors, origins, cars and purchases.

The ``validate_`` functions flag invalid rows with a rejection ``reason`` instead of dropping them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.text import parse_car_label, parse_person_name
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.updates import first_rejection_reason
from tallyhouse.plans.cars.tables import (
    MAX_LABEL_PART_LENGTH,
    MAX_NAME_LENGTH,
    MAX_ORIGIN_LENGTH,
    PHONE_LENGTH,
    PRICE_TYPE,
    MAX_SURNAME_LENGTH,
)

PERSON_KEY = ["name", "surname", "phone"]
INVALID_LABEL_CONDITION = f"model IS NULL OR greatest(length(brand), length(model), length(color)) > {MAX_LABEL_PART_LENGTH}"


def with_buyer_name(sales: DataFrame) -> DataFrame:
    """Add the ``name`` and ``surname`` columns, which together with ``phone`` identify the buyer."""
    return sales.withColumns(parse_person_name("person"))


def validate_people(sales: DataFrame) -> DataFrame:
    """Apply ``validate_person_counts`` to the people in the given sales."""
    return validate_person_counts(
        with_buyer_name(sales).selectExpr(*PERSON_KEY, "1 AS n_sales", "id AS sale_ids")
    )


def validate_person_counts(partial_counts: DataFrame) -> DataFrame:
    """Aggregate partial ``n_sales`` counts and XORed ``sale_ids`` into one validated row per person.

    A negative count retracts sales. Only people with exactly one sale get a ``sale_id`` and can qualify as buyers.
    """
    reason = first_rejection_reason(
        {
            "missing value": "name IS NULL OR phone IS NULL",
            "name too long": f"length(name) > {MAX_NAME_LENGTH}",
            "surname too long": f"length(surname) > {MAX_SURNAME_LENGTH}",
            "phone too long": f"length(phone) > {PHONE_LENGTH}",
            "repeat buyer": "n_sales > 1",
        }
    )
    people = partial_counts.groupBy(*PERSON_KEY).agg(
        F.sum("n_sales").alias("n_sales"), bit_xor("sale_ids").alias("sale_ids")
    )
    sale_id = expr("IF(n_sales = 1, sale_ids, NULL)")
    return people.filter("n_sales > 0").withColumns(
        {"sale_id": sale_id, "reason": reason}
    )


def buyers(people: DataFrame) -> DataFrame:
    """Deduplicate valid people by phone number, keeping the one with the lowest sale ID."""
    name_aggs = (
        min_by(column, "sale_id").alias(column) for column in ("name", "surname")
    )
    return (
        people.filter("reason IS NULL")
        .groupBy("phone")
        .agg(F.min("sale_id").alias("sale_id"), *name_aggs)
    )


def get_rejected_people(people: DataFrame, stored_buyers: DataFrame) -> DataFrame:
    """Return the people excluded from the buyer dimension, with the rejection reason."""
    phone_duplicates = people.filter("reason IS NULL").join(
        stored_buyers, "sale_id", "left_anti"
    )
    return people.filter("reason IS NOT NULL").unionByName(
        phone_duplicates.withColumn("reason", lit("phone taken"))
    )


def descriptions(sales: DataFrame) -> DataFrame:
    """Return the distinct car descriptions, a small table that feeds the color, origin and car dimensions."""
    grouped = sales.groupBy(
        "auto", "gasoline_consumption", col("brand_origin").alias("origin")
    )
    description_counts = grouped.agg(
        F.min("id").alias("first_sale_id"), count("*").alias("n_sales")
    )
    return description_counts.withColumns(parse_car_label("auto"))


def validate_colors(car_descriptions: DataFrame) -> DataFrame:
    """Validate each distinct color, including colors from otherwise invalid labels."""
    reason = first_rejection_reason(
        {
            "missing value": "color IS NULL",
            "too long": f"length(color) > {MAX_LABEL_PART_LENGTH}",
        }
    )
    return car_descriptions.select("color").distinct().withColumn("reason", reason)


def validate_origins(car_descriptions: DataFrame) -> DataFrame:
    """Validate each distinct country of origin. Null is a valid value."""
    reason = first_rejection_reason(
        {"too long": f"length(origin) > {MAX_ORIGIN_LENGTH}"}
    )
    return car_descriptions.select("origin").distinct().withColumn("reason", reason)


def validate_descriptions(car_descriptions: DataFrame) -> DataFrame:
    """Check that each description has a valid label and a non-null origin within the length limit."""
    reason = first_rejection_reason(
        {
            "invalid label": INVALID_LABEL_CONDITION,
            "missing origin": "origin IS NULL",
            "origin too long": f"length(origin) > {MAX_ORIGIN_LENGTH}",
        }
    )
    return car_descriptions.withColumn("reason", reason)


def cars(car_descriptions: DataFrame) -> DataFrame:
    """Return the earliest valid description per brand and model. ``n_descriptions`` above 1 indicates a conflict."""
    attribute_columns = ("gasoline_consumption", "origin")
    # A plain filter would be pushed down to the sales scan and parse every label instead of only the distinct ones.
    return (
        validate_descriptions(car_descriptions)
        .groupBy("brand", "model", *attribute_columns)
        .agg(expr("min(first_sale_id) FILTER (WHERE reason IS NULL) AS first_sale_id"))
        .filter("first_sale_id IS NOT NULL")
        .groupBy("brand", "model")
        .agg(
            *(
                min_by(column, "first_sale_id").alias(column)
                for column in attribute_columns
            ),
            count("*").alias("n_descriptions"),
        )
    )


def rejected_descriptions(car_descriptions: DataFrame) -> DataFrame:
    """Return descriptions that are invalid or conflict with an earlier description of the same model."""
    attributes = struct("gasoline_consumption", "origin")
    canonical_cars = cars(car_descriptions).select(
        "brand", "model", attributes.alias("winner")
    )
    conflict_reason = when(
        attributes != col("winner"), "conflicts with an earlier sale"
    )
    validated = join_lookup(
        validate_descriptions(car_descriptions), canonical_cars, ["brand", "model"]
    )
    return validated.withColumn("reason", coalesce("reason", conflict_reason)).filter(
        "reason IS NOT NULL"
    )


def validate_sales(
    sales: DataFrame, buyer_dim: DataFrame, car_dim: DataFrame
) -> DataFrame:
    """Join sales to the buyer and car dimensions, round prices to two decimal places, and flag invalid rows.

    Rows with a null ``reason`` are purchases. If stored dimensions are passed, their surrogate keys are included.
    """
    base_sales = sales.drop("gasoline_consumption", "brand_origin").withColumnRenamed(
        "id", "sale_id"
    )
    with_buyer = base_sales.join(
        buyer_dim.drop(*PERSON_KEY).withColumn("has_buyer", lit(True)),
        "sale_id",
        "left",
    )
    reason = first_rejection_reason(
        {
            "no_buyer": "has_buyer IS NULL",
            "bad_auto": INVALID_LABEL_CONDITION,
            "no_car": "n_descriptions IS NULL",
            "no_date": "sale_date IS NULL",
            "bad_price": "price IS NULL",
            "person_mismatch": "person != concat(name, ' ', surname)",
        }
    )
    return (
        join_lookup(
            with_buyer_name(with_buyer).withColumns(parse_car_label("auto")),
            car_dim,
            ["brand", "model"],
        )
        .withColumn("price", col("price").try_cast(PRICE_TYPE))
        .withColumn("reason", reason)
        .drop("has_buyer", "n_descriptions")
    )


def validate_staged_sales(sales: DataFrame) -> DataFrame:
    """Run ``validate_sales`` against dimensions derived on the fly, for reports that need no surrogate keys."""
    return validate_sales(
        sales, buyers(validate_people(sales)), cars(descriptions(sales))
    )
