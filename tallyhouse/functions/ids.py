"""UUID keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.functions.sql import sql_text

# 8-4-4-4-12 hexadecimal digits, case-insensitive.
UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def stable_uuid(namespace: str, *key_columns: str) -> Column:
    """Generate a deterministic, lower-case, name-based UUID from ``namespace`` and ``key_columns``.

    Unlike a random UUID, it is stable across task retries and job reruns.
    """
    digest = f"md5({sql_text(namespace)} || to_json(struct({', '.join(key_columns)})))"
    return expr(
        f"""concat(substr({digest}, 1, 8), '-', substr({digest}, 9, 4), '-3', substr({digest}, 14, 3),
                   '-8', substr({digest}, 18, 3), '-', substr({digest}, 21, 12))"""
    )
