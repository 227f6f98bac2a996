"""Bulk table updates, expressed as transformations from existing rows to new rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, struct

from tallyhouse.functions.comparison import compare
from tallyhouse.functions.sql import sql_text
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.ranking import first_per_group


def first_rejection_reason(rules: Mapping[str, str]) -> Column:
    """Return the name of the first rule whose SQL condition is true, or null. A null condition does not match."""
    cases = " ".join(
        f"WHEN {condition} THEN {sql_text(name)}" for name, condition in rules.items()
    )
    return expr(f"CASE {cases} END")


def passes_all_rules_sql(rules: Mapping[str, str]) -> str:
    """Build a SQL predicate matching rows for which every rejection rule is false.

    Unlike a filter on ``first_rejection_reason``, it can be pushed down to a Parquet scan.
    """
    return " AND ".join(f"NOT ({condition})" for condition in rules.values())


def split_valid_and_rejected(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows (null ``reason``) and rejected rows."""
    return df.filter("reason IS NULL").drop("reason"), df.filter("reason IS NOT NULL")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def upsert_by_key(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``target`` by key. Matched rows are fully replaced, even where the new value is null."""
    return (
        target.join(changes.select(*key), list(key), "left_anti")
        .unionByName(changes)
        .select(target.columns)
    )


def latest_by_key(versions: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return each key's row from the last table version that contains it."""
    if len(versions) == 1:
        return versions[0]
    versioned = union_all(
        df.withColumn("_version", lit(version)) for version, df in enumerate(versions)
    )
    return first_per_group(versioned, key, [desc("_version")]).drop("_version")


def merge_by_key(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert like ``upsert_by_key``, adding an ``action`` to each row: inserted, updated, unchanged or kept."""
    value_cols = [column for column in target.columns if column not in key]
    old = target.select(*key, struct(*value_cols).alias("old"))
    new = changes.select(*key, struct(*value_cols).alias("new"))
    action = first_rejection_reason(
        {
            "kept": "new IS NULL",
            "inserted": "old IS NULL",
            "unchanged": "old <=> new",
            "updated": "true",
        }
    )
    merged = old.join(new, list(key), "full").withColumns(
        {"row": coalesce("new", "old"), "action": action}
    )
    return merged.select(*key, "row.*", "action")


def diff_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the changes between two table versions: ``action`` (insert, update or delete), ``before``, ``after``.

    ``before`` and ``after`` are full-row structs, or null if the row is absent. Keys and values compare null-safely.
    """
    row = struct(*old.columns)
    before = old.select(row.alias("before"))
    after = new.select(row.alias("after"))
    join_condition = " AND ".join(
        f"before.`{column}` <=> after.`{column}`" for column in key
    )
    action = first_rejection_reason(
        {
            "insert": "before IS NULL",
            "delete": "after IS NULL",
            "update": "before != after",
        }
    )
    return (
        before.join(after, expr(join_condition), "full")
        .select(action.alias("action"), "*")
        .filter("action IS NOT NULL")
    )


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Flatten ``diff_by_key`` output to ``action`` and the columns of ``after``, or of ``before`` for deletes."""
    return changes.select("action", coalesce("after", "before").alias("row")).select(
        "action", "row.*"
    )


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Convert ``diff_by_key`` output to delta rows, with a ``sign`` of -1 for retractions and 1 for additions."""
    deltas_sql = "inline(array(struct(before AS row, -1L AS sign), struct(after AS row, 1L AS sign)))"
    return (
        changes.selectExpr(deltas_sql).filter("row IS NOT NULL").select("row.*", "sign")
    )


def with_outdated_flag(
    changes: DataFrame,
    target: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Add ``is_outdated`` to each change, true if the matching ``target`` row has the same or a later version.

    Versions compare column by column, nulls first, so a row that has never been changed makes no change outdated.
    """
    stored_versions = target.select(*key, struct(*version_cols).alias("_stored"))
    is_outdated = coalesce(struct(*version_cols) <= col("_stored"), lit(False))
    return (
        join_lookup(changes, stored_versions, key)
        .withColumn("is_outdated", is_outdated)
        .drop("_stored")
    )


def compare_by_key(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compare old values with new ones for keys in both table versions, returning each result as ``<column>_cmp``."""
    joined = old.alias("old").join(new.alias("new"), list(key))
    return joined.select(
        *key,
        *(
            compare(f"old.`{name}`", f"new.`{name}`").alias(f"{name}_cmp")
            for name in columns
        ),
    )
