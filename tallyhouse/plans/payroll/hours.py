"""Reports on logged hours."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    desc,
    desc_nulls_first,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    size,
    trunc,
    when,
    xxhash64,
)

from tallyhouse.functions.comparison import compare_lists
from tallyhouse.functions.sql import all_not_null_sql
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ordering import with_running_total
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.series import fill_missing_days
from tallyhouse.plans.payroll.timesheets import compute_worker_totals

WORK_RECORD_COLUMNS = ["employee_id", "project_id", "work_date", "work_hours"]

# HyperLogLog sketches with 2^14 registers typically have a relative error below 1%.
HLL_LG_CONFIG_K = 14


def best_workers(logs: DataFrame, employees: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` employee names per project by total hours.

    Employees with the same name are aggregated together. Ties are broken by the higher work log count.
    """
    worker_totals = compute_worker_totals(logs.filter("project_id IS NOT NULL"))
    by_name = (
        join_lookup(
            worker_totals,
            employees.selectExpr("id AS employee_id", "name"),
            ["employee_id"],
            how="inner",
        )
        .groupBy("project_id", "name")
        .agg(F.sum("hours").alias("total_hours"), F.sum("n_logs").alias("n_logs"))
    )
    order = [desc_nulls_first("total_hours"), desc("n_logs"), asc_nulls_last("name")]
    return top_n_per_group(by_name, ["project_id"], order, n).select(
        "project_id", "place", "name", "total_hours"
    )


def get_busiest_days(logs: DataFrame, n: int = 3) -> DataFrame:
    """Return each employee's top ``n`` days by hours worked, including ties."""
    valid_logs = logs.filter(all_not_null_sql("employee_id", "work_date", "work_hours"))
    daily_hours = valid_logs.groupBy("employee_id", "work_date").agg(
        F.sum("work_hours").alias("day_hours")
    )
    return top_n_per_group(
        daily_hours,
        ["employee_id"],
        [desc("day_hours")],
        n,
        ties="rank",
        name="day_rank",
    )


def running_hours(logs: DataFrame) -> DataFrame:
    """Return each work log with its project's cumulative hours through that date and total count of non-null hours."""
    totals = with_running_total(
        logs, ["project_id"], "work_date", "work_hours", "running_hours", "n_timed"
    )
    return totals.select("id", "project_id", "work_date", "running_hours", "n_timed")


def build_project_calendar(logs: DataFrame) -> DataFrame:
    """Return daily hours per project, filling in missing dates between its first and last work date."""
    valid_logs = logs.filter(all_not_null_sql("project_id", "work_date"))
    daily_hours = valid_logs.groupBy("project_id", "work_date").agg(
        F.sum("work_hours").alias("day_hours")
    )
    return fill_missing_days(daily_hours, ["project_id"], "work_date", "day_hours")


def estimate_project_workers(logs: DataFrame) -> DataFrame:
    """Return approximate distinct worker counts per project, both monthly and cumulative.

    The cumulative count merges the monthly HLL sketches, so the work logs are scanned and shuffled only once.
    """
    cumulative_window = Window.partitionBy("project_id").orderBy("month_start")
    return (
        logs.filter(all_not_null_sql("project_id", "employee_id", "work_date"))
        .groupBy("project_id", trunc("work_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_logs"),
            hll_sketch_agg(xxhash64("employee_id"), HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("workers", hll_sketch_estimate("sketch"))
        .withColumn(
            "workers_to_date",
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)),
        )
        .drop("sketch")
    )


def get_distinct_work_records(logs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the deduplicated union of the stored work logs and the submitted entries."""
    return (
        logs.select(WORK_RECORD_COLUMNS)
        .union(entries.select(WORK_RECORD_COLUMNS))
        .distinct()
    )


def compare_paid_days(logs: DataFrame) -> DataFrame:
    """Compare each employee's sorted arrays of worked dates and paid dates.

    A ``verdict`` of Less means that payment skipped a day. The arrays hold distinct dates, so their size is bounded
    by the date range.
    """

    def collect_work_dates(condition: str) -> Column:
        null_suffix = (
            f"IF(any({condition} AND work_date IS NULL), array(NULL), array())"
        )
        return expr(
            f"sort_array(collect_set(IF({condition}, work_date, NULL))) || {null_suffix}"
        )

    return (
        logs.filter("employee_id IS NOT NULL")
        .groupBy("employee_id")
        .agg(
            collect_work_dates("true").alias("worked"),
            collect_work_dates("is_paid").alias("paid"),
        )
        .select(
            "employee_id",
            size("worked").alias("n_worked"),
            size("paid").alias("n_paid"),
            when(size("paid") > 0, compare_lists("worked", "paid")).alias("verdict"),
        )
    )
