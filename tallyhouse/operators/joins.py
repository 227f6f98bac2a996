"""Equi-joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, count, expr, pmod, xxhash64

from tallyhouse.functions.sql import all_not_null_sql
from tallyhouse.session import (
    materialize,
    coalesce_by_row_count,
    get_shuffle_partitions,
)

MAX_BROADCAST_BYTES = 32 * 2**20
# Changed keys are broadcast repeatedly and concurrently, so their size estimate includes hash table overhead.
MAX_KEY_BYTES = 16 * 2**20
HASH_ENTRY_BYTES = 72
MATCHES_PER_BLOCK = 256


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a derived DataFrame and add a broadcast hint if its measured size is within ``max_bytes``.

    Spark assumes that anything derived from a large table is large, and shuffles the other side of a join before it
    has runtime statistics. Measuring first avoids that shuffle. A DataFrame over the limit uses a regular shuffle join.
    """
    materialized_df = materialize(df)
    n_rows, size_bytes = materialized_df.selectExpr(
        "count(*)", estimate_size_sql(materialized_df)
    ).first()
    return (
        broadcast(coalesce_by_row_count(materialized_df, n_rows))
        if size_bytes <= max_bytes
        else materialized_df
    )


def is_broadcastable(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is small enough to broadcast. This scans it, so it should be cheap to read again."""
    return df.selectExpr(estimate_size_sql(df)).first()[0] <= max_bytes


def estimate_size_sql(df: DataFrame) -> str:
    """Return a SQL aggregate that estimates the in-memory size of ``df`` in bytes."""
    return f"coalesce(sum(octet_length(STRING(struct(*))) + {8 * len(df.columns)}), 0)"


def estimate_hash_table_size_sql(keys: DataFrame) -> str:
    """Like ``estimate_size_sql``, but for a broadcast hash table, where a short key takes several times its size."""
    return f"{estimate_size_sql(keys)} + {HASH_ENTRY_BYTES} * count(*)"


def with_join_hint(keys: DataFrame, is_small: bool) -> DataFrame:
    """Hint a broadcast join if ``is_small`` and a sort-merge join otherwise, overriding Spark's file-based estimate."""
    return keys.hint("broadcast" if is_small else "merge")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    also: str = "true",
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key, keeping one copy of the join keys.

    ``also`` is an additional SQL join condition.

    Spark broadcasts the lookup table if it is small, and otherwise splits the skewed keys of ``df`` across tasks.
    Skew handling only applies when both sides come directly from a shuffle, which a table just grouped by the join
    key does not. Null-safe equality hashes the key differently, which forces a separate shuffle for that table.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null_sql(*on))
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = expr(
        " AND ".join(
            [
                *(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()),
                f"({also})",
            ]
        )
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_many_to_many(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    matches_per_block: int = MATCHES_PER_BLOCK,
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    Such a key has small input but huge output, so Spark does not detect the skew. Both sides are salted into blocks,
    and each pair of blocks is joined in its own task. Keys with few rows in ``right_df`` go through ``join_lookup``,
    which handles skew in ``left_df`` alone. Both sides are read more than once.
    """

    def count_blocks(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*on).agg(
            ceil(count("*") / matches_per_block).alias(count_col)
        )

    skewed_keys_df = count_blocks(right_df, "_partner_blocks").filter(
        "_partner_blocks > 1"
    )
    if skewed_keys_df.isEmpty():
        return join_lookup(left_df, right_df, on, how="inner")

    block_counts_df = broadcast_if_small(
        skewed_keys_df.join(count_blocks(left_df, "_row_blocks"), list(on))
    )

    def salt_and_replicate(
        df: DataFrame, own_prefix: str, other_prefix: str
    ) -> DataFrame:
        return (
            join_lookup(df, block_counts_df, on, how="inner")
            .withColumn(
                f"{own_prefix}_block",
                pmod(xxhash64(*df.columns), f"{own_prefix}_blocks"),
            )
            .withColumn(
                f"{other_prefix}_block",
                expr(f"explode(sequence(0, {other_prefix}_blocks - 1))"),
            )
            .drop("_row_blocks", "_partner_blocks")
        )

    salted_keys = [*on, "_row_block", "_partner_block"]
    salted_left_df = salt_and_replicate(left_df, "_row", "_partner").repartition(
        get_shuffle_partitions(left_df.sparkSession), *salted_keys
    )
    salted_join_df = salted_left_df.join(
        salt_and_replicate(right_df, "_partner", "_row"), salted_keys
    ).drop("_row_block", "_partner_block")
    unsalted_dfs = (
        join_lookup(df, block_counts_df, on, how="left_anti")
        for df in (left_df, right_df)
    )
    return join_lookup(*unsalted_dfs, on, how="inner").unionByName(salted_join_df)
