"""Timeline reports. Timestamps are timezone-naive and are never converted between time zones."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    lit,
    shiftrightunsigned,
    timestamp_add,
    to_date,
    when,
    xxhash64,
)

# Sentinel value displayed in place of a null timestamp.
UNKNOWN_TIME = datetime(1970, 1, 1)


def get_next_or_last_dividend(dividends: DataFrame, now: datetime) -> DataFrame:
    """Return each client's next dividend, falling back to the most recent past one.

    Null timestamps are compared as ``UNKNOWN_TIME``. A client whose latest timestamp equals that value and who also
    has a null timestamp gets two rows.
    """
    timestamp = col("dividend_time")
    candidates = array(
        F.min(when(timestamp >= _timestamp_literal(now), timestamp)),
        F.max(when(timestamp < _timestamp_literal(now), timestamp)),
        F.max(when(timestamp.isNull(), _timestamp_literal(UNKNOWN_TIME))),
    )
    latest_sql = "explode(filter(candidates, candidate -> candidate = array_max(candidates))) AS displayed_dividend"
    return (
        dividends.groupBy("client_id")
        .agg(candidates.alias("candidates"))
        .selectExpr("client_id", latest_sql)
    )


def count_daily_posts(posts: DataFrame) -> DataFrame:
    """Count posts per day, omitting days without posts. Supports batch and streaming DataFrames."""
    return posts.groupBy(to_date("ts").alias("dt")).agg(count("*").alias("cnt"))


def with_running_count(daily_counts: DataFrame) -> DataFrame:
    """Add a running total to daily counts, with null dates last. The unpartitioned window has only one row per day."""
    return daily_counts.withColumn(
        "running_cnt", F.sum("cnt").over(Window.orderBy(asc_nulls_last("dt")))
    )


def generate_random_dividends(
    spark: SparkSession,
    n_rows: int,
    center_time: datetime,
    seed: int = 0,
    max_offset: timedelta = timedelta(days=100),
    null_fraction: float = 0.1,
    n_clients: int = 10,
    first_id: int = 11,
) -> DataFrame:
    """Generate synthetic dividends with timestamps triangularly distributed within ``max_offset`` of ``center_time``.

    Random values are derived by hashing the seed and the id, so the output does not depend on partitioning.
    """

    def uniform(salt: str) -> Column:
        return shiftrightunsigned(xxhash64(lit(f"{seed} {salt}"), "id"), 11) / float(
            2**53
        )

    offset_micros = (
        (uniform("ahead") - uniform("back")) * (max_offset // timedelta(microseconds=1))
    ).cast("bigint")
    timestamp = timestamp_add(
        "MICROSECOND", offset_micros, _timestamp_literal(center_time)
    )
    return spark.range(first_id, first_id + n_rows).select(
        "id",
        (col("id") % n_clients).alias("client_id"),
        when(uniform("known") >= null_fraction, timestamp).alias("dividend_time"),
    )


def _timestamp_literal(timestamp: datetime) -> Column:
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
