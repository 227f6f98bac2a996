"""Entry points that run the car jobs and reports on an input directory. Jobs write to a trial warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.updates import first_rejection_reason
from tallyhouse.plans.cars import normalize, pricing, tables
from tallyhouse.session import materialize, new_run_folder, repartition_small_scan
from tallyhouse.sources.catalog import register_tables
from tallyhouse.sources.inputs import (
    CAR_FEED_LINES,
    CAR_SALES_RAW,
    input_path,
    read_input,
)
from tallyhouse.sources.warehouse import Snapshot, Warehouse

PURCHASE_IDS = ["purchase_id", "buyer_id", "car_id", "color_id"]
PURCHASE_DETAILS = [
    *normalize.PERSON_KEY,
    *("brand", "model", "color", "gasoline_consumption", "origin"),
    *("sale_date", "price", "discount"),
]

# Batch filters for incrementally loading historical sales into the buyer dimension.
BUYER_BATCHES = {
    1: "sale_date < DATE '2020-01-01'",
    2: "sale_date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'",
    3: "sale_date > DATE '2022-12-31' OR sale_date IS NULL",
}

# Train/test split: the price model is trained on sales before this date and scores the rest.
FIRST_PREDICTED_DAY = date(2023, 1, 1)


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and rejection reason of each staged sale excluded from the purchases."""
    validated = normalize.validate_staged_sales(_read_sales(spark, data_dir))
    return validated.filter("reason IS NOT NULL").selectExpr("sale_id AS id", "reason")


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, CAR_SALES_RAW)


def _read_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(normalize.descriptions(_read_sales(spark, data_dir)))


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.validate_staged_sales(_read_sales(spark, data_dir)).filter(
        "reason IS NULL"
    )
