"""Reports on JSON menus of the shape ``{category: {dish: price}}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, desc, explode, lit, map_keys

from tallyhouse.functions.json_values import (
    as_decimal,
    parse_document,
    get_member,
    members,
)
from tallyhouse.operators.ranking import first_per_group, filter_max_rows
from tallyhouse.session import materialize

# The menu category for pizzas.
PIZZA_CATEGORY = "Пицца"


def build_price_list(menus: DataFrame) -> DataFrame:
    """Flatten menus to one row per distinct cafe name, category, dish and price. Non-numeric prices become null."""
    return (
        menus.filter("cafe_name IS NOT NULL")
        .select(
            "cafe_name",
            explode(members(parse_document("menu"))).alias("category", "dishes"),
        )
        .select(
            "cafe_name",
            "category",
            explode(members(col("dishes"))).alias("dish", "price"),
        )
        .withColumn("price", as_decimal(col("price"), 18, 2))
        .distinct()
    )


def largest_menu(
    menus: DataFrame, sites: DataFrame, category: str = PIZZA_CATEGORY
) -> DataFrame:
    """Return the cafe names with the most dishes in ``category`` across all their restaurants, including ties.

    ``menus`` holds the distinct menus per cafe name. Each menu applies to every site with that name.
    """
    dish_counts = menus.groupBy("cafe_name").agg(
        F.sum(array_size(map_keys(_extract_dishes(category)))).alias("n_dishes")
    )
    with_site_counts = dish_counts.join(sites.groupBy("cafe_name").count(), "cafe_name")
    totals = with_site_counts.selectExpr("cafe_name", "n_dishes * count AS cnt")
    return filter_max_rows(materialize(totals.filter("cnt > 0")), "cnt")


def priciest_pizza(
    menus: DataFrame, sites: DataFrame, category: str = PIZZA_CATEGORY
) -> DataFrame:
    """Return the most expensive dish in ``category`` per cafe name in ``sites``, by price rounded to an integer."""
    priced_dishes = (
        menus.withColumn("category", lit(category))
        .select(
            "cafe_name",
            "category",
            explode(_extract_dishes(category)).alias("pizza", "price"),
        )
        .withColumn("price", as_decimal(col("price"), 10, 0).try_cast("int"))
        .filter("price IS NOT NULL")
    )
    most_expensive = first_per_group(
        priced_dishes, ["cafe_name"], [desc("price"), "pizza"]
    )
    return most_expensive.join(sites.select("cafe_name").distinct(), "cafe_name")


def _extract_dishes(category: str) -> Column:
    return members(get_member(parse_document("menu"), category))
