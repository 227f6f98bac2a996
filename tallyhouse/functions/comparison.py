"""Three-way comparisons that return ``Less``, ``Greater`` or ``Equal``, or null if either operand is null.

Strings are compared in code point order. Arguments are SQL expressions.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

# Maps each SQL function name to its operand type. Spark has no function overloading, so each type needs its own name.
SQL_COMPARISONS = {
    "compare_text": "STRING",
    "compare_integer": "BIGINT",
    "compare_decimal": "DECIMAL(38, 18)",
    "compare_date": "DATE",
    "compare_timestamp": "TIMESTAMP_NTZ",
    "compare_instant": "TIMESTAMP_LTZ",
    "compare_date_list": "ARRAY<DATE>",
}


def compare(left: str, right: str) -> Column:
    """Compare ``left`` with ``right``. Supports any orderable type."""
    return expr(_compare_sql(left, right))


def compare_lists(left: str, right: str) -> Column:
    """Compare two arrays lexicographically.

    Null elements are equal to each other and sort last. A proper prefix sorts before the longer array.
    """
    return expr(_compare_lists_sql(left, right))


def register_comparisons(spark: SparkSession) -> None:
    """Register ``SQL_COMPARISONS`` as temporary SQL functions in the session."""
    for name, data_type in SQL_COMPARISONS.items():
        body = (
            _compare_lists_sql("a", "b")
            if data_type.startswith("ARRAY")
            else _compare_sql("a", "b")
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a {data_type}, b {data_type}) RETURNS STRING RETURN {body}"
        )


def _compare_sql(left: str, right: str) -> str:
    return f"""
        CASE WHEN {left} < {right} THEN 'Less'
             WHEN {left} > {right} THEN 'Greater'
             WHEN {left} = {right} THEN 'Equal' END"""


def _compare_lists_sql(left: str, right: str) -> str:
    # Spark sorts null elements first; pairing each element with an is-null flag sorts them last.
    return _compare_sql(
        *(
            f"transform({side}, v -> struct(v IS NULL AS absent, v AS value))"
            for side in (left, right)
        )
    )
