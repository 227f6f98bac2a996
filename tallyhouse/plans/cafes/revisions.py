"""Change detection between two releases of the curated restaurant tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.updates import first_rejection_reason, union_all
from tallyhouse.plans.cafes import tables
from tallyhouse.plans.cafes.jobs import read_restaurants
from tallyhouse.plans.cafes.normalize import SITE_KEY
from tallyhouse.sources.spec import TableSpec
from tallyhouse.sources.warehouse import Snapshot


def compare_snapshots(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return every curated row in ``after`` with its ``table_name`` and ``status`` (added, changed or same).

    Tenures and bills are joined to the dimensions they reference. For restaurants and managers that exist in
    ``before``, ``old_uuid`` holds their UUID in that snapshot.
    """

    def diff_table(spec: TableSpec, *value_columns: str) -> DataFrame:
        row_expr = f"struct({', '.join([*spec.key, *value_columns])})"
        unchanged_rows, old_rows, new_rows = after.split_since(before, spec)
        joined = new_rows.join(
            old_rows.selectExpr(*spec.key, f"{row_expr} AS old"), spec.key, "left"
        )
        all_rows = joined.unionByName(unchanged_rows.withColumn("old", expr(row_expr)))
        status = first_rejection_reason(
            {"added": "old IS NULL", "same": f"old = {row_expr}", "changed": "true"}
        )
        old_uuid = (
            col("old")[spec.key[0]] if len(spec.key) == 1 else lit(None).cast("string")
        )
        with_status = all_rows.withColumns(
            {"table_name": lit(spec.name), "status": status, "old_uuid": old_uuid}
        )
        return with_status.select(
            "table_name", "status", "old_uuid", *spec.key, *value_columns
        )

    def join_restaurants(df: DataFrame) -> DataFrame:
        return join_lookup(
            df, read_restaurants(after).drop("menu"), ["restaurant_uuid"], how="inner"
        )

    tenures = diff_table(tables.TENURES, "date_begin", "date_end")
    table_diffs = [
        join_restaurants(diff_table(tables.RESTAURANTS)),
        diff_table(tables.MANAGERS, "manager", "manager_phone"),
        join_restaurants(
            join_lookup(
                tenures, after.read(tables.MANAGERS), ["manager_uuid"], how="inner"
            )
        ),
        join_restaurants(diff_table(tables.DAILY_BILLS, "avg_check")),
    ]
    output_columns = [
        "restaurant_uuid",
        *SITE_KEY,
        *tables.MANAGERS.columns,
        "date_begin",
        "date_end",
        "sales_date",
        "avg_check",
    ]
    return union_all(table_diffs).select(
        "table_name", "status", "old_uuid", *output_columns
    )
