"""Validate table constraints before publishing.

Parquet does not enforce constraints, so those of a ``TableSpec`` are checked in bulk. The ``find_*`` functions return
the violating rows or keys; ``enforce_constraints`` raises if there are any.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, xxhash64

from tallyhouse.functions.ids import UUID_PATTERN
from tallyhouse.functions.sql import all_not_null_sql, sql_text
from tallyhouse.operators.key_set import KeySet
from tallyhouse.operators.updates import union_all
from tallyhouse.sources.spec import TableSpec


class ConstraintError(ValueError):
    """Raised when rows violate declared constraints. ``violations`` holds row counts by table and rule."""

    def __init__(self, violations: Mapping[tuple[str, str], int]):
        self.violations = dict(violations)
        messages = (
            f"{table}: {n_rows} rows break {rule}"
            for (table, rule), n_rows in sorted(violations.items())
        )
        super().__init__("; ".join(messages))


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], primary: bool = False
) -> DataFrame:
    """Return the duplicate key values, with their counts as ``n_rows``.

    A key containing a null always violates a primary key, and never a unique constraint.
    """
    key_not_null = all_not_null_sql(*key)
    counts_df = df.groupBy(*key).agg(count("*").alias("n_rows"))
    return counts_df.filter(
        f"n_rows > 1 OR NOT ({key_not_null})"
        if primary
        else f"n_rows > 1 AND {key_not_null}"
    )


def find_orphan_keys(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null foreign key absent from ``parent`` as ``missing_value``, with its count as ``n_rows``."""
    counts_df = df.groupBy(col(column).alias("missing_value")).agg(
        count("*").alias("n_rows")
    )
    parent_keys_df = parent.select(col(parent_column).alias("missing_value")).distinct()
    return counts_df.filter("missing_value IS NOT NULL").join(
        parent_keys_df, "missing_value", "left_anti"
    )


def find_check_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that violate a NOT NULL or CHECK constraint, with a sorted ``failed_rules`` array.

    A NOT NULL violation is reported under its column name.
    """
    rules = sorted(_build_check_rules(spec))
    return _filter_violations(df, rules).withColumn(
        "failed_rules",
        _failed_rule_labels([(sql_text(name), predicate) for name, predicate in rules]),
    )


def find_domain_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per value outside its column's domain, with its ``column_name`` and ``problem``.

    The problem is ``enum``, ``length``, ``uuid``, or ``range`` for a number that the declared type cannot hold.
    """
    rules = [
        (
            f"struct({sql_text(column)} AS column_name, '{violation_type}' AS problem)",
            predicate,
        )
        for column, violation_type, predicate in _build_domain_rules(df, spec)
    ]
    failed_rules = _failed_rule_labels(rules).cast(
        "array<struct<column_name:string,problem:string>>"
    )
    return _filter_violations(df, rules).select("*", inline(failed_rules))


@dataclass(frozen=True)
class UnvalidatedChanges:
    """Changes affecting a table since it last passed validation.

    Attributes:
        rows: The inserted and updated rows, if any.
        lost_parents: The rows deleted from each parent table.
    """

    rows: DataFrame | None
    lost_parents: Mapping[TableSpec, DataFrame]


def enforce_constraints(
    specs: Sequence[TableSpec],
    read: Callable[[TableSpec], DataFrame],
    unchecked: Callable[[TableSpec], UnvalidatedChanges | None] = lambda _: None,
) -> None:
    """Raise ``ConstraintError`` if any row violates a constraint. ``read`` loads the tables and their parents.

    Each constraint is expressed as a maximum row count per key value, so one shuffle validates all tables.

    If ``unchecked`` returns a table's changes, that table is validated incrementally. Existing rows are then shuffled
    only if they may share a key with a new row, and their foreign keys are read only if parent rows were deleted.
    """
    violations_df = violations(specs, read, unchecked)
    if violations_df is not None and (violation_rows := violations_df.collect()):
        raise ConstraintError(
            {(table, rule): n_rows for table, rule, n_rows in violation_rows}
        )


def violations(
    specs: Sequence[TableSpec],
    read: Callable[[TableSpec], DataFrame],
    unchecked: Callable[[TableSpec], UnvalidatedChanges | None],
) -> DataFrame | None:
    """Return ``table``, ``rule`` and ``n_rows`` per violated constraint, or None if there is nothing to check."""
    read = cache(read)
    unfiltered_sources = []
    changed_sources = []
    existing_sources = []
    for spec in specs:
        changes = unchecked(spec)
        for counter in _build_counters(spec, read(spec)):
            if changes is None:
                unfiltered_sources.append((read(counter.table), counter))
                continue
            upserted_df = changes.rows
            deleted_parents_df = changes.lost_parents.get(counter.parent)
            changed_df = upserted_df if counter.n_rows else deleted_parents_df
            if changed_df is not None and counter.key:
                changed_sources.append((changed_df, counter))
            if deleted_parents_df is not None or (
                upserted_df is not None and counter.allowance
            ):
                existing_sources.append((read(counter.table), counter))
            elif upserted_df is not None:
                unfiltered_sources.append((upserted_df, counter))
    if not (
        counters := [counter for _, counter in unfiltered_sources + existing_sources]
    ):
        return None

    rules = list(dict.fromkeys(counter.rule for counter in counters))
    key_aliases = [
        f"key_{position}"
        for position in range(max(len(counter.key) for counter in counters))
    ]
    counter_dfs = (
        [_build_counter_rows(unfiltered_sources, rules, key_aliases)]
        if unfiltered_sources
        else []
    )
    if existing_sources:
        key_hash = xxhash64("rule", *key_aliases).alias("digest")
        changed_keys = KeySet(
            _build_counter_rows(changed_sources, rules, key_aliases).select(key_hash)
        )
        # False positives are harmless: an unchanged key keeps all its rows, so it still satisfies its constraint.
        counter_dfs.append(
            changed_keys.narrow(
                _build_counter_rows(existing_sources, rules, key_aliases).select(
                    "*", key_hash
                )
            )
        )
    rule_names_sql = ", ".join(
        f"struct({sql_text(table)} AS table, {sql_text(rule)} AS rule)"
        for table, rule in rules
    )
    return (
        union_all(counter_dfs)
        .groupBy("rule", *key_aliases)
        .agg(F.sum("n_rows").alias("n_rows"), F.max("allowance").alias("allowance"))
        .filter("n_rows > allowance")
        .groupBy("rule")
        .agg(F.sum("n_rows").alias("n_rows"))
        .selectExpr(f"array({rule_names_sql})[rule] AS name", "n_rows")
        .select("name.*", "n_rows")
    )


@dataclass(frozen=True)
class _ConstraintCounter:
    """Defines how a table's rows that match a condition contribute to a rule's per-key row count and limit."""

    rule: tuple[str, str]
    table: TableSpec
    key: Sequence[str] = ()
    condition: str = "true"
    n_rows: int = 1
    allowance: int = 0
    parent: TableSpec | None = None

    @property
    def applies(self) -> str:
        return f"({self.condition}) AND {all_not_null_sql(*self.key)}"

    def sql(self, number: int, key_aliases: Sequence[str]) -> str:
        aliased_keys = zip_longest(
            (f"`{column}`" for column in self.key), key_aliases, fillvalue="NULL"
        )
        key_sql = "".join(
            f", STRING({expr}) AS {alias}" for expr, alias in aliased_keys
        )
        counts_sql = f"{self.n_rows} AS n_rows, {self.allowance}L AS allowance"
        return f"struct({self.applies} AS applies, {number} AS rule, {counts_sql}{key_sql})"


def _build_counters(spec: TableSpec, df: DataFrame) -> Iterator[_ConstraintCounter]:
    """Yield counters that allow no rows failing a check, one per unique key, and any number per existing parent key."""
    for name, predicate in _build_check_rules(spec):
        yield _ConstraintCounter(
            (spec.name, f"check {name}"), spec, condition=predicate
        )
    for column, violation_type, predicate in _build_domain_rules(df, spec):
        yield _ConstraintCounter(
            (spec.name, f"{violation_type} of {column}"), spec, condition=predicate
        )
    for key in filter(None, [spec.primary_key, *spec.unique]):
        yield _ConstraintCounter(
            (spec.name, f"unique {', '.join(key)}"), spec, key, allowance=1
        )
    for field in spec.fields:
        if parent := field.parent:
            rule = (spec.name, f"foreign key {field.name}")
            yield _ConstraintCounter(rule, spec, [field.name], parent=parent)
            yield _ConstraintCounter(
                rule,
                parent,
                parent.primary_key,
                n_rows=0,
                allowance=2**63 - 1,
                parent=parent,
            )


def _build_counter_rows(
    sources: Sequence[tuple[DataFrame, _ConstraintCounter]],
    rules: Sequence[tuple[str, str]],
    key_aliases: Sequence[str],
) -> DataFrame:
    """Return one row per counter and matching source row. Keyed counters on the same source share one scan."""
    counters_by_scan = defaultdict(list)
    for df, counter in sources:
        counters_by_scan[df, bool(counter.key)].append(counter)
    counter_df = union_all(
        df.filter(
            " OR ".join(f"({counter.applies})" for counter in counters)
        ).selectExpr(
            f"inline(array({', '.join(counter.sql(rules.index(counter.rule), key_aliases) for counter in counters)}))"
        )
        for (df, _), counters in counters_by_scan.items()
    )
    return counter_df.filter("applies")


def _build_check_rules(spec: TableSpec) -> list[tuple[str, str]]:
    """Return (rule name, SQL predicate) pairs. Each predicate is true for rows that violate the rule."""
    not_null_rules = [(column, f"`{column}` IS NULL") for column in spec.required]
    return not_null_rules + [
        (name, f"NOT ({condition})") for name, condition in spec.checks.items()
    ]


def _build_domain_rules(
    df: DataFrame, spec: TableSpec
) -> Iterator[tuple[str, str, str]]:
    """Yield (column, violation type, SQL predicate) tuples. Each predicate is true for rows that violate the rule."""
    actual_types = dict(df.dtypes)
    for column in spec.fields:
        column_sql = f"`{column.name}`"
        if column.allowed:
            yield column.name, "enum", f"{column_sql} NOT IN ({', '.join(map(sql_text, column.allowed))})"
        if column.max_length is not None:
            yield column.name, "length", f"length({column_sql}) > {column.max_length}"
        if column.is_uuid:
            yield column.name, "uuid", f"{column_sql} NOT RLIKE {sql_text(UUID_PATTERN)}"
        if column.is_numeric and actual_types[column.name] != column.type:
            yield column.name, "range", f"{column_sql} IS NOT NULL AND try_cast({column_sql} AS {column.type}) IS NULL"


def _filter_violations(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    return df.filter(" OR ".join(f"({predicate})" for _, predicate in rules) or "false")


def _failed_rule_labels(rules: Sequence[tuple[str, str]]) -> Column:
    """Return an array of the SQL labels whose predicates are true."""
    return F.expr(
        f"array_compact(array({', '.join(f'CASE WHEN {predicate} THEN {label} END' for label, predicate in rules)}))"
    )
