"""Table specs: column types, defaults, and constraints on stored rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType

INTEGER_TYPES = ("int", "bigint")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    Attributes:
        type: A Spark SQL type name.
        required: Whether the column is non-nullable.
        default: SQL expression for the value used when rows are written without this column.
        max_length: The maximum string length, in code points.
        allowed: The allowed values; empty means unrestricted.
        is_uuid: Whether values must be hyphenated UUIDs.
        parent: The table this foreign key references; its primary key must contain every non-null value.
    """

    name: str
    type: str
    required: bool = False
    default: str = "NULL"
    max_length: int | None = None
    allowed: Sequence[str] = ()
    is_uuid: bool = False
    parent: TableSpec | None = None

    @property
    def is_numeric(self) -> bool:
        return self.type in INTEGER_TYPES or self.type.startswith("decimal")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        primary_key: Non-nullable columns that together uniquely identify a row.
        unique: Column groups with a unique constraint; nulls are treated as distinct.
        checks: SQL check constraints by name; a row violates one only if it evaluates to false, not null.
        nullable_key: Columns that identify a row by null-safe equality when there is no primary key.
        bucketed_by: The column to bucket by, so that joins on it avoid a shuffle.
        monthly_by: The date column to partition by month, so that date range reads can prune partitions.
    """

    name: str
    fields: Sequence[Field]
    primary_key: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    nullable_key: Sequence[str] = ()
    bucketed_by: str | None = None
    monthly_by: str | None = None

    @property
    def key(self) -> list[str]:
        """The merge key used to match changes to existing rows."""
        return list(self.primary_key or self.nullable_key)

    @property
    def parents(self) -> list[TableSpec]:
        return list(
            dict.fromkeys(column.parent for column in self.fields if column.parent)
        )

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def required(self) -> list[str]:
        return [
            column.name
            for column in self.fields
            if column.required or column.name in self.primary_key
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column.name}` {column.type}" for column in self.fields)

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Select exactly this table's columns from ``df``, filling missing columns with their defaults."""
        input_columns = set(df.columns)
        return df.selectExpr(
            [
                (
                    f"`{c.name}`"
                    if c.name in input_columns
                    else f"CAST({c.default} AS {c.type}) AS `{c.name}`"
                )
                for c in self.fields
            ]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select exactly this table's columns from ``df`` and cast them to their declared types.

        Fractional values in integer columns are rounded half away from zero, since a plain cast would truncate them.
        """
        fractional_columns = {
            column.name
            for column in df.schema
            if isinstance(column.dataType, FractionalType)
        }

        def build_cast_sql(column: Field) -> str:
            needs_rounding = (
                column.type in INTEGER_TYPES and column.name in fractional_columns
            )
            value = f"round(`{column.name}`)" if needs_rounding else f"`{column.name}`"
            return f"CAST({value} AS {column.type}) AS `{column.name}`"

        return self.with_defaults(df).selectExpr(
            [build_cast_sql(column) for column in self.fields]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. The optimizer eliminates joins and unions with it."""
        return self.with_defaults(spark.range(0).select().limit(0))

    def stricter(self, *fields: Field, **overrides) -> TableSpec:
        """Return a copy with ``fields`` added or replaced, and with ``overrides`` such as keys or checks applied."""
        fields_by_name = {column.name: column for column in (*self.fields, *fields)}
        return replace(self, fields=list(fields_by_name.values()), **overrides)

    def quarantine(self, name: str, nullable_key: Sequence[str] = ()) -> TableSpec:
        """Return a spec for this table's rejected rows: the same columns without constraints, plus a ``reason``."""
        types = {column.name: column.type for column in self.fields}
        return TableSpec(
            name, plain_fields(**types, reason="string"), nullable_key=nullable_key
        )


def plain_fields(**types: str) -> list[Field]:
    """Build unconstrained fields from column names and types."""
    return [Field(name, type_name) for name, type_name in types.items()]
