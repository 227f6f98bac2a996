"""Test physical plan properties that determine query cost on large tables."""

import re

import pytest
from pyspark.sql.functions import lit, repeat

from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.operators.ordering import with_previous_row
from tallyhouse.plans.cafes import queries as cafes
from tallyhouse.plans.payroll import queries as payroll
from tallyhouse.plans.payroll.tables import COUNTED_ENTRIES
from tallyhouse.plans.payroll.timesheets import compute_closing_bonuses
from tallyhouse.sources.inputs import WORK_LOGS, read_input
from tests.helpers import final_plan, largest_task_share, table


@pytest.fixture(autouse=True)
def full_plans(set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "query, pushed",
    [
        (payroll.review_warnings, "LessThanOrEqual(work_date,2023-12-31)"),
        (cafes.district_bills, "In(cafe_type, [bar,coffee_shop,pizzeria,restaurant])"),
    ],
)
def test_filters_are_pushed_down(spark, data_dir, query, pushed):
    assert pushed in final_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query, columns",
    [
        (cafes.bill_trend, {"report_id", "report_date", "cafe_name", "avg_check"}),
        (payroll.running_hours, {"id", "project_id", "work_date", "work_hours"}),
    ],
)
def test_unused_columns_are_pruned(spark, data_dir, query, columns):
    schemas = " ".join(
        re.findall("ReadSchema: struct<(.*)>", final_plan(query(spark, data_dir)))
    )
    assert set() < set(re.findall(r"(\w+):", schemas)) <= columns


@pytest.mark.parametrize("max_bytes, is_broadcast", [(10**6, True), (10**5, False)])
def test_table_is_broadcast_only_within_size_limit(
    spark, many_tasks, max_bytes, is_broadcast
):
    lookup_df = spark.range(200).withColumn("text", repeat(lit("x"), 1000))
    joined_df = join_lookup(
        spark.range(1000), broadcast_if_small(lookup_df, max_bytes), ["id"], how="inner"
    )
    assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 200


def test_skewed_window_partition_is_split_across_tasks(spark, many_tasks):
    df = spark.range(150_000).selectExpr("IF(id % 3 = 0, 0, id % 1000) AS g", "id")
    assert (
        largest_task_share(
            with_previous_row(df, ["g"], ["id"], block_rows=1000).filter(
                "previous.id >= 0"
            )
        )
        < 0.25
    )


def test_deduplication_skips_older_files(spark, warehouse):
    snapshot = warehouse.publish({COUNTED_ENTRIES: spark.range(100).toDF("entry_id")})
    new_entries = snapshot.unseen(
        spark.range(98, 101).toDF("entry_id"), "entry_id", COUNTED_ENTRIES
    )
    assert "GreaterThanOrEqual(entry_id,98)" in final_plan(new_entries)
    assert new_entries.collect() == [(100,)]


def test_closing_bonuses_filter_projects_before_aggregating_logs(spark, data_dir):
    projects = table(spark, "project_id string, estimated_time int", [("p", 100)])
    plan = (
        compute_closing_bonuses(projects, read_input(spark, data_dir, WORK_LOGS))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    plan_nodes = re.findall("Aggregate|LeftSemi|parquet", plan.toString())
    assert plan_nodes[-3:] == ["Aggregate", "LeftSemi", "parquet"]
