"""Helpers for building test DataFrames and comparing results."""

import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.spec import TableSpec


def table(spark: SparkSession, schema: str | TableSpec, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def write_input_file(input_dir: Path, spec: TableSpec, rows) -> str:
    """Append ``rows`` to an input table as a new Parquet file and return ``input_dir``."""
    table_dir = input_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else _to_arrow_table(StructType.fromDDL(spec.ddl), rows)
    )
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(input_dir)


def bag(rows) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def values(rows: DataFrame) -> list:
    """Collect a single-column DataFrame into a list, preserving order."""
    return [value for (value,) in rows.collect()]


def final_plan(rows: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = values(rows.groupBy(spark_partition_id()).count().select("count"))
    return max(partition_sizes) / sum(partition_sizes)


def count_shuffled_rows(rows: DataFrame) -> int:
    """Return the total number of shuffle records the query writes."""
    return _sum_plan_metric(rows, "shuffleRecordsWritten")


def count_broadcast_rows(rows: DataFrame) -> int:
    """Return the total number of rows the query broadcasts."""
    return _sum_plan_metric(rows, "numOutputRows", "BroadcastExchange")


def _sum_plan_metric(rows: DataFrame, metric_name: str, node_prefix: str = "") -> int:
    """Execute the query and sum a metric over the plan nodes whose names start with ``node_prefix``."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        children = node.children()
        metric = node.metrics().get(metric_name)
        node_value = (
            metric.get().value()
            if metric.isDefined() and node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    # Build a new query, because one that has already run would skip its shuffle stages.
    fresh_df = rows.select("*")
    fresh_df.collect()
    plan = fresh_df._jdf.queryExecution().executedPlan()
    return sum_subtree(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def count_written_rows(warehouse, spec: TableSpec) -> int:
    """Return the number of rows the latest release wrote to a table."""
    files = Path(warehouse.root.removeprefix("file:"), spec.name).glob(
        f"{warehouse.snapshot().number:08d}-*/**/part-*"
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


def connect_duckdb(input_dir: str):
    """Open a DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _to_arrow_table(struct: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))
