"""Register published tables in the Spark catalog, so that SQL users can query them.

The catalog updates one object at a time, but all tables in a release must switch atomically. Each table is therefore
a fixed view that filters one union view, and a single statement points the union view at the next release. Spark prunes
the other tables from the query plan, and predicate pushdown and column pruning work as usual.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.functions.sql import sql_name, sql_text, table_name, unique_name
from tallyhouse.sources.layout import (
    DELETED_COLUMN,
    INSERTED_COLUMN,
    month_column,
    month_sql,
    patch_spec,
    with_month_column,
)
from tallyhouse.sources.spec import TableSpec
from tallyhouse.sources.warehouse import Snapshot


def register_tables(
    snapshot: Snapshot,
    namespace: str,
    specs: Sequence[TableSpec],
    raw: Sequence[TableSpec] = (),
) -> None:
    """Register ``specs`` in ``namespace`` and the ``raw`` tables in ``<namespace>_raw``, all from the same release.

    If interrupted at any point, readers see either the previously registered release or this one. The files are
    read through external tables in ``<namespace>_files``; dropping one of those deletes no data. A table partitioned
    by month exposes the month as an extra column, and filtering on it enables partition pruning.
    """
    spark = snapshot.spark
    files_namespace = f"{namespace}_files"
    namespace_by_spec = dict.fromkeys(specs, namespace) | dict.fromkeys(
        raw, f"{namespace}_raw"
    )
    for name in {files_namespace, *namespace_by_spec.values()}:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(name)} LOCATION {sql_text(snapshot.root + '/_catalog')}"
        )

    def build_union_branch(branch_spec: TableSpec) -> str:
        select_exprs = (
            f"{sql_name(column.name) if spec is branch_spec else f'CAST(NULL AS {column.type})'} AS {_column_alias(spec, column.name)}"
            for spec in namespace_by_spec
            for column in with_month_column(spec).fields
        )
        return f"SELECT {sql_text(branch_spec.name)} AS owner, {', '.join(select_exprs)} FROM ({_snapshot_read_sql(snapshot, branch_spec, files_namespace)})"

    union_view = table_name(
        files_namespace,
        unique_name(
            "current",
            [(spec.name, with_month_column(spec).ddl) for spec in namespace_by_spec],
        ),
    )
    create_or_alter_view(
        spark,
        union_view,
        " UNION ALL ".join(map(build_union_branch, namespace_by_spec)),
    )
    for spec, view_namespace in namespace_by_spec.items():
        name = table_name(view_namespace, spec.name)
        comment = f"Rows of {union_view}"
        if not (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).description == comment
        ):
            columns = ", ".join(
                f"{_column_alias(spec, column)} AS {sql_name(column)}"
                for column in with_month_column(spec).columns
            )
            query = f"SELECT {columns} FROM {union_view} WHERE owner = {sql_text(spec.name)}"
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} COMMENT {sql_text(comment)} AS {query}"
            )


def create_or_alter_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view, or alter it atomically if it exists. ``CREATE OR REPLACE`` would drop it first."""
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def _snapshot_read_sql(snapshot: Snapshot, spec: TableSpec, namespace: str) -> str:
    """Build the SQL equivalent of ``snapshot.read``, registering one external table per folder."""

    def build_scan_sql(folder: str, storage_spec: TableSpec) -> str:
        layout = snapshot.layout(folder)
        name = layout.register(snapshot.spark, namespace, storage_spec, folder)
        needs_month_column = spec.monthly_by and not layout.monthly
        month_expr = (
            f", {month_sql(sql_name(spec.monthly_by))} AS {month_column(spec)}"
            if needs_month_column
            else ""
        )
        return f"SELECT *{month_expr} FROM {name} WHERE {snapshot.current_rows(folder)}"

    columns = ", ".join(map(sql_name, with_month_column(spec).columns))
    join_condition = " AND ".join(
        f"kept.{column} <=> patch.{column}" for column in map(sql_name, spec.key)
    )
    query = " UNION ALL ".join(
        build_scan_sql(folder, spec) for folder in snapshot.folders(spec)
    )
    for folder in snapshot.patches(spec):
        patch_sql = build_scan_sql(folder, patch_spec(spec))
        hint = "/*+ BROADCAST(patch) */" * snapshot.can_broadcast(folder)
        upserts_and_deletes_sql = f"{patch_sql} AND {INSERTED_COLUMN} IS NOT TRUE"
        query = f"""SELECT {hint} {columns} FROM ({query}) AS kept LEFT ANTI JOIN ({upserts_and_deletes_sql}) AS patch ON {join_condition}
            UNION ALL SELECT {columns} FROM ({patch_sql}) WHERE {DELETED_COLUMN} IS NOT TRUE"""
    return query


def _column_alias(spec: TableSpec, column: str) -> str:
    return sql_name(f"{spec.name}__{column}")
