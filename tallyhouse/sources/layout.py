"""Storage layouts for a folder of Parquet files: unpartitioned, bucketed, or partitioned by month."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.functions.sql import sql_name, sql_text, table_name, unique_name
from tallyhouse.operators.updates import union_all
from tallyhouse.sources.spec import Field, TableSpec

# Tombstone flag for patch rows that delete their key.
DELETED_COLUMN = "_deleted"
# Flag for patch rows whose key is known to be new, so they do not supersede any stored row.
INSERTED_COLUMN = "_inserted"
# Spark keeps bucketing metadata only in its catalog, so each bucketed folder is an external table in this namespace.
BUCKET_NAMESPACE = "tallyhouse_buckets"


class Layout(NamedTuple):
    """A folder's layout: hashed on one column into ``buckets`` or, if ``monthly``, partitioned on ``monthly_by``."""

    bucketed_by: str | None = None
    buckets: int = 0
    monthly: bool = False

    def write(self, df: DataFrame, spec: TableSpec, folder: str) -> None:
        """Write ``df`` to ``folder`` in this layout.

        Bucketed writes produce one file per bucket. Monthly writes need no shuffle: each task writes one file for
        each month in its data.
        """
        if self.buckets and self.monthly:
            raise ValueError(
                f"{spec.name} cannot be stored both in buckets and by month"
            )
        if self.buckets:
            name = _external_table_name(
                _bucket_namespace(df.sparkSession, folder), spec, folder
            )
            writer = df.repartition(self.buckets, self.bucketed_by).write.bucketBy(
                self.buckets, self.bucketed_by
            )
            writer.sortBy(self.bucketed_by).saveAsTable(name, "parquet", path=folder)
        elif self.monthly:
            with_month = df.withColumn(
                month_column(spec), expr(month_sql(sql_name(spec.monthly_by)))
            )
            with_month.write.parquet(folder, partitionBy=month_column(spec))
        else:
            df.write.parquet(folder)

    def read(
        self,
        spark: SparkSession,
        spec: TableSpec,
        folders: Sequence[str],
        date_range: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Read folders stored in this layout. Monthly partitions are pruned to those that overlap ``date_range``."""
        if self.buckets:
            namespace = _bucket_namespace(spark, folders[0])
            return union_all(
                spark.table(self.register(spark, namespace, spec, folder))
                for folder in folders
            )
        if not self.monthly:
            return spark.read.schema(spec.ddl).parquet(*folders)
        df = union_all(
            spark.read.schema(with_month_column(spec).ddl).parquet(folder)
            for folder in folders
        )
        if date_range:
            df = df.filter(
                month_range_filter_sql(spec, *(f"DATE '{day}'" for day in date_range))
            )
        return df.select(spec.columns)

    def register(
        self, spark: SparkSession, namespace: str, spec: TableSpec, folder: str
    ) -> str:
        """Create an external table for ``folder`` if none exists, and return the table name."""
        name = _external_table_name(namespace, spec, folder)
        columns = spec.ddl
        layout_clause = ""
        if self.buckets:
            key = sql_name(self.bucketed_by)
            layout_clause = (
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            )
        if self.monthly:
            columns = with_month_column(spec).ddl
            layout_clause = f"PARTITIONED BY ({month_column(spec)})"
        storage_clause = f"USING parquet {layout_clause} LOCATION {sql_text(folder)}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) {storage_clause}")
        if self.monthly:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return name


def patch_spec(spec: TableSpec) -> TableSpec:
    """Return the spec for a table's patches, which are small and stored without bucketing or partitioning."""
    flag_fields = (
        Field(name, "boolean", default="false")
        for name in (DELETED_COLUMN, INSERTED_COLUMN)
    )
    return spec.stricter(*flag_fields, bucketed_by=None, monthly_by=None)


def with_month_column(spec: TableSpec) -> TableSpec:
    """Return the spec with its month partition column added, if the table is partitioned by month."""
    return spec.stricter(Field(month_column(spec), "int")) if spec.monthly_by else spec


def month_column(spec: TableSpec) -> str:
    return f"{spec.monthly_by}_month"


def month_sql(date_sql: str) -> str:
    """Build SQL that converts a date to a ``yyyyMM`` integer, such as 202401."""
    return f"(100 * year({date_sql}) + month({date_sql}))"


def month_range_filter_sql(spec: TableSpec, start_date: str, end_date: str) -> str:
    """Build a partition filter on the month column that covers an inclusive date range."""
    return f"{month_column(spec)} >= {month_sql(start_date)} AND {month_column(spec)} <= {month_sql(end_date)}"


def _external_table_name(namespace: str, spec: TableSpec, folder: str) -> str:
    return table_name(namespace, unique_name(spec.name, [folder, spec.ddl]))


def _bucket_namespace(spark: SparkSession, folder: str) -> str:
    location = f"{folder.rpartition('/')[0]}/_catalog"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {BUCKET_NAMESPACE} LOCATION {sql_text(location)}"
    )
    return BUCKET_NAMESPACE
