"""Entry points that run the timeline reports directly on an input folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.timelines import reports
from tallyhouse.plans.timelines.tables import TRIAL_DIVIDENDS
from tallyhouse.sources.catalog import register_tables
from tallyhouse.sources.inputs import DIVIDENDS, EVENTS, read_input
from tallyhouse.sources.warehouse import Warehouse

TRIAL_NAMESPACE = "trial_timelines"
NOW = datetime(2024, 1, 15, 12)


def next_or_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's next dividend, falling back to the most recent past one."""
    return reports.get_next_or_last_dividend(
        read_input(spark, data_dir, DIVIDENDS), NOW
    )


def daily_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily post counts with a running total."""
    return reports.with_running_count(
        reports.count_daily_posts(read_input(spark, data_dir, EVENTS))
    )


def random_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, register and return a table of random dividends with the same row count as the input table."""
    random_dividends = reports.generate_random_dividends(
        spark, read_input(spark, data_dir, DIVIDENDS).count(), NOW
    )
    with Warehouse.trial(spark, "timelines").release() as release:
        release.replace(TRIAL_DIVIDENDS, random_dividends)
    register_tables(release, TRIAL_NAMESPACE, [TRIAL_DIVIDENDS])
    return release.read(TRIAL_DIVIDENDS)
