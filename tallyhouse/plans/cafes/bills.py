"""Reports on daily bills.

``bills`` has a ``sales_date`` and an ``avg_check`` per venue and day, and ``venues`` has a ``cafe_name`` and a
``cafe_type``. They join on ``venue_key``: the restaurant's UUID in the stored tables, or its name in raw reports.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    kll_sketch_agg_bigint,
    lag,
    lit,
    regr_intercept,
    regr_slope,
)

from tallyhouse.functions.numeric import (
    exact_mean,
    percent_change,
    rounded_ratio,
    rounded_ratio_sql,
)
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.updates import first_rejection_reason
from tallyhouse.plans.cafes.tables import CAFE_TYPES, MONEY_TYPE, YEARLY_CHANGE

EXCLUDED_YEARS = (2023,)
DAYS_PER_YEAR = 365.25

# Quantile sketches of this size have a rank error below 0.1%.
SKETCH_SIZE = 4096


def top_by_type_sql(bills: str, venues: str, venue_key: str, n: int = 3) -> str:
    """Build SQL for the top ``n`` cafe names by mean bill within each type, from two tables or subqueries.

    Returns SQL text because a view defined in SQL, unlike one created from a DataFrame, picks up the current files on
    every read. Names are ranked by their unrounded mean, nulls first.
    """
    return f"""
        WITH by_key AS (
            SELECT {venue_key}, sum(avg_check) AS total, count(avg_check) AS n_bills FROM {bills} GROUP BY {venue_key}
        ),
        by_name AS (
            SELECT cafe_type, cafe_name, CAST(sum(total) AS DECIMAL(28, 2)) AS total, sum(n_bills) AS n_bills
            FROM {venues} JOIN by_key USING ({venue_key})
            GROUP BY cafe_type, cafe_name
        ),
        placed AS (
            SELECT *, row_number() OVER (
                PARTITION BY cafe_type ORDER BY try_divide(total, n_bills) DESC NULLS FIRST, cafe_name
            ) AS place
            FROM by_name
        )
        SELECT cafe_type, place, cafe_name, {rounded_ratio_sql("total", "n_bills")} AS avg_check
        FROM placed
        WHERE place <= {n}"""


def compute_yearly_totals(bills: DataFrame, venue_key: str) -> DataFrame:
    """Sum (``total``) and count (``n_bills``) non-null bills per venue and year, so that means can be rolled up."""
    by_year = bills.groupBy(venue_key, F.year("sales_date").alias("year_sales"))
    return by_year.agg(
        F.sum("avg_check").alias("total"), count("avg_check").alias("n_bills")
    )


def yearly_change(
    bills: DataFrame,
    venues: DataFrame,
    venue_key: str,
    excluded_years: Collection[int] = EXCLUDED_YEARS,
) -> DataFrame:
    """Compute the mean bill per cafe name, type and year, and its percent change from the previous available year.

    The change is computed from the rounded means, and is null when the previous mean is 0.
    """
    for year in excluded_years:
        bills = bills.filter(
            ~col("sales_date").between(date(year, 1, 1), date(year, 12, 31))
        )
    venue_lookup = venues.select(
        sorted({venue_key, "cafe_name", "cafe_type"})
    ).distinct()
    window = Window.partitionBy("cafe_name", "cafe_type").orderBy("year_sales")
    return (
        join_lookup(
            compute_yearly_totals(bills, venue_key),
            venue_lookup,
            [venue_key],
            how="inner",
        )
        .groupBy("year_sales", "cafe_name", "cafe_type")
        .agg(rounded_ratio("sum(total)", "sum(n_bills)").alias("year_avg"))
        .withColumn("prev_year", lag("year_avg").over(window))
        .withColumn("pct_change", percent_change("year_avg", "prev_year"))
    )


def compare_yearly_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each row of a refreshed yearly report with its previous mean and a status: added, changed or same."""
    join_key = list(YEARLY_CHANGE.primary_key)
    old_means = old.selectExpr(*join_key, "year_avg AS old_avg", "true AS was_there")
    status = first_rejection_reason(
        {
            "added": "was_there IS NULL",
            "same": "old_avg <=> year_avg",
            "changed": "true",
        }
    )
    compared = new.join(old_means, join_key, "left").withColumn("status", status)
    return compared.selectExpr(*join_key, "old_avg", "year_avg AS new_avg", "status")


def compute_yearly_means(bills: DataFrame) -> DataFrame:
    """Compute the number of reported days and the mean bill per cafe name and year."""
    by_year = bills.groupBy("cafe_name", F.year("sales_date").alias("year_sales"))
    return by_year.agg(
        count("*").alias("n_days"), exact_mean("avg_check").alias("year_avg")
    )


def fit_linear_trend(
    bills: DataFrame, forecast_date: date, min_days: int = 10
) -> DataFrame:
    """Fit a least-squares bill trend per cafe name, returning the slope per year and the value on ``forecast_date``."""
    day_offset = datediff("sales_date", lit(forecast_date))
    return (
        bills.filter("avg_check IS NOT NULL")
        .groupBy("cafe_name")
        .agg(
            count("*").alias("n_days"),
            (regr_slope("avg_check", day_offset) * DAYS_PER_YEAR).alias(
                "slope_per_year"
            ),
            regr_intercept("avg_check", day_offset).alias("forecast"),
        )
        .filter(col("n_days") >= min_days)
    )


def estimate_percentiles(
    reports: DataFrame, percentiles: Collection[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the reported bills per cafe type and year. Each estimate is an observed value."""
    cents = (col("avg_check") * 100).cast("bigint")
    percentile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {p / 100}D) * 0.01 AS {MONEY_TYPE}) AS p{p}"
        for p in percentiles
    )
    return (
        reports.filter(
            f"report_date IS NOT NULL AND avg_check >= 0 AND cafe_type IN {CAFE_TYPES}"
        )
        .groupBy("cafe_type", F.year("report_date").alias("year_sales"))
        .agg(
            count("*").alias("n_reports"),
            kll_sketch_agg_bigint(cents, SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr("cafe_type", "year_sales", "n_reports", *percentile_exprs)
    )
