"""Helpers for building Spark SQL expression strings."""

import hashlib


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def table_name(namespace: str, name: str) -> str:
    return f"{sql_name(namespace)}.{sql_name(name)}"


def unique_name(prefix: str, content: object) -> str:
    """Generate a deterministic name from ``prefix`` and a hash of ``content``."""
    return f"{prefix}_{hashlib.sha256(repr(content).encode()).hexdigest()[:16]}"


def all_not_null_sql(*columns: str) -> str:
    """Build a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    return (
        " AND ".join(f"{sql_name(column)} IS NOT NULL" for column in columns) or "true"
    )


def sql_let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once as ``name`` in ``body``. Spark would otherwise recompute it in branches and lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"
