"""Date range joins, rewritten as equi-joins to avoid a Cartesian product within a hot key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, trunc

from tallyhouse.operators.joins import (
    broadcast_if_small,
    join_many_to_many,
    join_lookup,
)
from tallyhouse.session import materialize

INTERVALS_PER_BUCKET = 128


def find_overlapping_pairs(
    intervals: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return each pair of overlapping intervals in a group once, as the structs ``earlier`` and ``later``.

    ``id_col`` identifies an interval within its group; both bounds are inclusive. Two intervals overlap exactly when
    the later one starts within the earlier one. Each group is therefore bucketed into date ranges with few interval
    starts, and an interval is joined only to the buckets it overlaps. The cost scales with the number of pairs found.
    """
    intervals = materialize(intervals)
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy(start_col)
    ) - col("count")
    buckets_df = (
        intervals.groupBy(*group_cols, start_col)
        .count()
        .withColumn("_stretch", floor(preceding_count / INTERVALS_PER_BUCKET))
        .groupBy(*group_cols, "_stretch")
        .agg(F.min(start_col).alias("_first"), F.max(start_col).alias("_last"))
    )
    bucketed_df = materialize(
        join_lookup(
            intervals,
            buckets_df,
            group_cols,
            how="inner",
            also=f"_first <= `{end_col}` AND _last >= `{start_col}`",
        )
    )
    join_keys = [*group_cols, "_stretch"]
    interval_struct = struct(start_col, id_col, end_col)
    earlier_df = bucketed_df.select(*join_keys, interval_struct.alias("earlier"))
    later_df = bucketed_df.filter(f"_first <= `{start_col}`").select(
        *join_keys, interval_struct.alias("later")
    )
    overlaps = f"later.`{start_col}` <= earlier.`{end_col}` AND earlier < later"
    return (
        join_many_to_many(earlier_df, later_df, join_keys)
        .filter(overlaps)
        .drop("_stretch")
    )


def join_effective_period(
    df: DataFrame, periods: DataFrame, group_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Add the columns of the period in effect on each row's ``date_col``, or nulls if there is none.

    A group's periods run from ``valid_from`` to ``valid_to`` (null if open-ended) and must not overlap. They are
    bucketed by the months in which the group has rows, so each row is compared with at most 31 periods.
    """
    with_month_df = df.withColumn("_month", trunc(date_col, "month"))
    monthly_periods_df = (
        with_month_df.select(*group_cols, "_month")
        .distinct()
        .join(periods, list(group_cols))
        .filter(
            "valid_from <= last_day(_month) AND (valid_to IS NULL OR valid_to >= _month)"
        )
    )
    is_effective = (
        f"valid_from <= `{date_col}` AND (valid_to IS NULL OR valid_to >= `{date_col}`)"
    )
    return join_lookup(
        with_month_df,
        broadcast_if_small(monthly_periods_df),
        [*group_cols, "_month"],
        also=is_effective,
    ).drop("_month")
