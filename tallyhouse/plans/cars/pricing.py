"""A log-linear car price model, fitted using only aggregations.

The log list price (before discount) is an intercept per car model plus a shared time trend. The trend is the
least-squares slope within car models, so a shift in the sales mix is not mistaken for inflation. Intercepts are based
on medians, which makes them robust to mistyped prices. An unseen car model falls back to the intercept of its brand,
then of its country of origin, then to the global intercept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    struct,
    substring_index,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.updates import first_rejection_reason

PLACEHOLDER_PRICE = 9_999_999
# Cap on the log price so that exp() does not overflow a double.
MAX_LOG_PRICE = 709

# Lookup keys for a sale's intercept, most specific first.
GROUPINGS = {
    "model": "lower(trim(substring_index(auto, ',', 1)))",
    "brand": "lower(substring_index(trim(substring_index(auto, ',', 1)), ' ', 1))",
    "origin": "lower(trim(brand_origin))",
}
GLOBAL_GROUPING = "all"

DAY_OFFSET_SQL = "datediff(sale_date, DATE '2020-01-01')"
LOG_DISCOUNT_FACTOR_SQL = "ln(IF(discount BETWEEN 0 AND 99, 1 - discount / 100, 1))"
MEDIAN_ACCURACY = 1000


def filter_trainable_sales(sales: DataFrame) -> DataFrame:
    """Return the sales usable for training: those with a car label, a date and a valid price."""
    return sales.filter(
        f"auto IS NOT NULL AND sale_date IS NOT NULL AND price > 0 AND price < {PLACEHOLDER_PRICE}"
    )


def train(sales: DataFrame) -> DataFrame:
    """Fit the model and return a ``log_price`` intercept per grouping and label, with the shared ``growth_per_day``."""
    examples = filter_trainable_sales(sales).selectExpr(
        "*",
        f"{DAY_OFFSET_SQL} AS day",
        f"ln(price) - {LOG_DISCOUNT_FACTOR_SQL} AS log_list_price",
    )
    slope = (
        examples.groupBy("auto")
        .agg(
            regr_sxy("log_list_price", "day").alias("sxy"),
            regr_sxx("log_list_price", "day").alias("sxx"),
        )
        .selectExpr("coalesce(try_divide(sum(sxy), sum(sxx)), 0)")
        .first()[0]
    )
    intercept = percentile_approx(
        col("log_list_price") - slope * col("day"), 0.5, MEDIAN_ACCURACY
    )
    map_entries = ", ".join(
        f"'{grouping}', {label_expr}"
        for grouping, label_expr in {**GROUPINGS, GLOBAL_GROUPING: "''"}.items()
    )
    return (
        examples.groupBy(substring_index("auto", ",", 1).alias("auto"), "brand_origin")
        .agg(intercept.alias("level"), count("*").alias("n_sales"))
        .selectExpr(
            "level", "n_sales", f"explode(map({map_entries})) AS (grouping, label)"
        )
        .filter("label IS NOT NULL")
        .groupBy("grouping", "label")
        .agg(expr("sum(level * n_sales) / sum(n_sales) AS log_price"))
        .withColumn("growth_per_day", lit(slope))
    )


def predict(sales: DataFrame, model: DataFrame) -> DataFrame:
    """Add a finite ``predicted_price`` to dated sales. It is null only if the training set was empty."""
    coefficients = struct("log_price", "growth_per_day")
    scored = sales
    for grouping, label_expr in GROUPINGS.items():
        coefficient_lookup = model.filter(col("grouping") == grouping).select(
            "label", coefficients.alias(f"_{grouping}")
        )
        scored = join_lookup(
            scored.withColumn("label", expr(label_expr)), coefficient_lookup, ["label"]
        )
    global_coefficients = (
        model.filter(col("grouping") == GLOBAL_GROUPING).select(coefficients).scalar()
    )
    log_price = f"_line.log_price + _line.growth_per_day * {DAY_OFFSET_SQL} + {LOG_DISCOUNT_FACTOR_SQL}"
    return scored.withColumn(
        "_line",
        coalesce(*(f"_{grouping}" for grouping in GROUPINGS), global_coefficients),
    ).selectExpr(
        *sales.columns,
        f"IF(_line IS NULL, NULL, exp(least({log_price}, {MAX_LOG_PRICE}))) AS predicted_price",
    )


def evaluate(scored: DataFrame, training_sales: DataFrame) -> DataFrame:
    """Return the median absolute error of the model and of a baseline that predicts the median training price."""
    baseline = (
        filter_trainable_sales(training_sales)
        .agg(percentile_approx(col("price").cast("double"), 0.5, MEDIAN_ACCURACY))
        .scalar()
    )
    absolute_errors = scored.filter("price IS NOT NULL").select(
        F.abs(col("price") - col("predicted_price")).alias("model_error"),
        F.abs(col("price") - baseline).alias("baseline_error"),
    )
    medians = (
        percentile_approx(column, 0.5, MEDIAN_ACCURACY).alias(column)
        for column in absolute_errors.columns
    )
    return absolute_errors.agg(count("*").alias("n_sales"), *medians)


def find_mispriced_sales(scored: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return sales whose price is missing, invalid, or at least ``factor`` times higher or lower than predicted."""
    finding = first_rejection_reason(
        {
            "unpriced": f"price IS NULL OR price <= 0 OR price >= {PLACEHOLDER_PRICE}",
            "too low": f"price * {factor} <= predicted_price",
            "too high": f"price >= predicted_price * {factor}",
        }
    )
    return scored.withColumn("finding", finding).filter("finding IS NOT NULL")
