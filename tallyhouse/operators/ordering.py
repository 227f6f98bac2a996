"""Row numbers, ranks, lags and running totals without moving a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    expr,
    lag,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import join_lookup
from tallyhouse.session import materialize, get_shuffle_partitions, store

PARTITION_ID = "_slice"
POSITION = "_position"

# Rows per block when a skewed group is split for a window function.
BLOCK_ROWS = 10_000


def materialize_partitions(
    df: DataFrame, order_by: Sequence[Column | str] = (), wide: bool = False
) -> DataFrame:
    """Materialize ``df`` with a ``PARTITION_ID`` and a ``POSITION`` that increases within each partition.

    With ``order_by``, the rows are range-partitioned and sorted first. Materializing fixes every row's position, so
    it stays consistent across later passes even if an executor is lost. ``wide`` selects columnar storage.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = df.withColumns(
        {PARTITION_ID: spark_partition_id(), POSITION: monotonically_increasing_id()}
    )
    return store(indexed_df) if wide else materialize(indexed_df)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    start: int = 1,
    wide: bool = False,
    condition: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers beginning at ``start``. Without ``order_by``, nothing is shuffled.

    If a SQL ``condition`` is given, rows that do not satisfy it get null.
    """
    is_skipped = expr(f"({condition or 'true'}) IS NOT TRUE")
    if condition and order_by:
        order_by = [is_skipped, *order_by]
    elif condition:
        df = df.sortWithinPartitions(is_skipped)
    partitioned_df = materialize_partitions(df, order_by, wide)
    partition_stats = sorted(
        partitioned_df.filter(~is_skipped)
        .groupBy(PARTITION_ID)
        .agg(F.min(POSITION), count("*"))
        .collect()
    )
    start_numbers = accumulate(
        (n_rows for _, _, n_rows in partition_stats), initial=start
    )
    offsets = {
        partition_id: start_number - min_position
        for (partition_id, min_position, _), start_number in zip(
            partition_stats, start_numbers
        )
    }
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = when(
        ~is_skipped, expr(f"{POSITION} + array({offsets_sql})[{PARTITION_ID}]")
    )
    return partitioned_df.withColumn(output_col, row_number).drop(
        PARTITION_ID, POSITION
    )


def with_dense_rank(
    df: DataFrame, value_col: str, output_col: str, order_by: Column | None = None
) -> DataFrame:
    """Add a global dense rank by ``value_col``, starting at 1. ``order_by`` sets the sort direction."""
    ranks_df = with_row_number(
        df.select(value_col).distinct(),
        output_col,
        [value_col if order_by is None else order_by],
    )
    return join_lookup(df, ranks_df, [value_col], how="inner", nulls_match=True)


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the same group, or null for the first row.

    Rows that are equal on ``group_cols`` and ``order_by`` must be exact duplicates, and are deduplicated. If a group
    is skewed, the sorted table is split into blocks of ``block_rows``, each also given the previous block's last row.
    If ``group_cols`` is empty, the whole table is one group.
    """
    previous = lag(
        struct(*(column for column in df.columns if column not in group_cols))
    )
    if not _has_skewed_group(df, group_cols, block_rows):
        is_duplicate = " AND ".join(
            f"previous.`{column}` <=> `{column}`" for column in order_by
        )
        lagged_df = df.withColumn(
            "previous",
            previous.over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return lagged_df.filter(f"previous IS NULL OR NOT ({is_duplicate})")

    current_block = f"_serial DIV {block_rows}"
    next_row_block = f"(_serial + 1) DIV {block_rows}"
    return (
        with_row_number(df.distinct(), "_serial", [*group_cols, *order_by])
        .withColumn(
            "_block", expr(f"explode(sequence({current_block}, {next_row_block}))")
        )
        .withColumn(
            "previous",
            previous.over(Window.partitionBy("_block", *group_cols).orderBy("_serial")),
        )
        .filter(f"_block = {current_block}")
        .drop("_serial", "_block")
    )


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    value_col: str,
    total_col: str,
    count_col: str,
) -> DataFrame:
    """Add the group's cumulative sum of ``value_col`` through each row's period, and its overall non-null count.

    Rows in the same period share a total, and null periods sort last. The window processes one row per group and period.
    """
    running_window = Window.partitionBy(*group_cols).orderBy(asc_nulls_last(period_col))
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = (
        df.groupBy(*group_cols, period_col)
        .agg(F.sum(value_col).alias(total_col), count(value_col).alias(count_col))
        .withColumns(
            {
                total_col: F.sum(total_col).over(running_window),
                count_col: F.sum(count_col).over(group_window),
            }
        )
    )
    return join_lookup(
        df, totals_df, [*group_cols, period_col], how="inner", nulls_match=True
    )


def _has_skewed_group(
    df: DataFrame, group_cols: Sequence[str], block_rows: int
) -> bool:
    """Return whether a group exceeds both ``block_rows`` and the average row count per shuffle partition.

    Groups are counted by hash bucket, a few per partition, to keep the shuffle small.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    bucket_counts_df = df.groupBy(
        pmod(xxhash64(struct(*group_cols)), 4 * n_partitions)
    ).count()
    max_bucket_rows, total_rows = bucket_counts_df.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    return max_bucket_rows > max(block_rows, total_rows / n_partitions)
