"""Comparison of corrected reports with the versions they replace."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.comparison import compare
from tallyhouse.functions.sql import all_not_null_sql
from tallyhouse.operators.ordering import with_previous_row

VENUE_DAY_KEY = ["cafe_name", "report_date"]


def compare_corrections(reports: DataFrame) -> DataFrame:
    """Compare each correction's bill, manager and arrival time with the previous report for the same venue and day."""
    versions = reports.select(
        *VENUE_DAY_KEY, "report_id", "avg_check", "manager", "received_at"
    )
    return (
        with_previous_row(
            versions.filter(all_not_null_sql(*VENUE_DAY_KEY)),
            VENUE_DAY_KEY,
            ["report_id"],
        )
        .filter("previous IS NOT NULL")
        .select(
            "report_id",
            col("previous.report_id").alias("prev_report_id"),
            compare("avg_check", "previous.avg_check").alias("bill_cmp"),
            compare("manager", "previous.manager").alias("manager_cmp"),
            compare("received_at", "previous.received_at").alias("time_cmp"),
            compare("date(received_at)", "date(previous.received_at)").alias("day_cmp"),
        )
    )
