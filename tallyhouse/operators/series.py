"""Series generation and date gap filling."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    coalesce,
    concat,
    datediff,
    element_at,
    expr,
    first,
    lead,
    lit,
    posexplode_outer,
    raise_error,
    when,
)

from tallyhouse.operators.joins import join_lookup


def generate_series(
    seeds: DataFrame,
    value_col: str,
    advance: Callable[[Column], Column],
    goes_on: Callable[[Column], Column],
    max_steps: int,
) -> DataFrame:
    """Apply ``advance`` to each seed's ``value_col`` while ``goes_on`` is true, returning one row per ``step`` from 0.

    Each distinct value's series is computed once, as an array, whereas a recursive query would run one job per step.
    A series also stops before repeating a value. One that needs more than ``max_steps`` fails the query instead of
    being truncated; ``recursion.iterate_to_fixpoint`` needs no such limit.
    """
    value_type = seeds.schema[value_col].dataType

    def get_next(series: Column) -> Column:
        return advance(element_at(series, -1)).cast(value_type)

    def has_next(series: Column) -> Column:
        return when(
            goes_on(element_at(series, -1)),
            ~array_contains(series, get_next(series)).eqNullSafe(True),
        )

    def append_next(series: Column, _: Column) -> Column:
        return when(
            has_next(series), concat(series, array(get_next(series)))
        ).otherwise(series)

    def check_complete(series: Column) -> Column:
        return when(
            has_next(series), raise_error(f"A series has more than {max_steps} steps")
        ).otherwise(series)

    initial = array(value_col).cast(f"array<{value_type.simpleString()}>")
    series = aggregate(
        array_repeat(lit(0), max_steps), initial, append_next, check_complete
    )
    series_by_value = seeds.select(value_col).distinct().withColumn("_series", series)
    other_cols = [column for column in seeds.columns if column != value_col]
    # A plain explode would make Spark filter out empty series, computing one for every seed before the distinct.
    steps = posexplode_outer("_series").alias("step", value_col)
    return join_lookup(seeds, series_by_value, [value_col], how="inner").select(
        *other_cols, steps
    )


def fill_missing_days(
    df: DataFrame, partition_by: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Fill the date gaps in each group with a ``value_col`` of 0, and number the group's days in ``day_no``.

    ``df`` must have one row per group and day, so each group's size is bounded by its date range.
    """
    window = Window.partitionBy(*partition_by).orderBy(date_col)
    intervals = df.withColumns(
        {
            "_days_before": datediff(date_col, first(date_col).over(window)),
            "_length": coalesce(
                datediff(lead(date_col).over(window), date_col), lit(1)
            ),
        }
    )
    return intervals.withColumn(
        "_offset", expr("explode(sequence(0, _length - 1))")
    ).selectExpr(
        *partition_by,
        f"date_add(`{date_col}`, _offset) AS `{date_col}`",
        "_days_before + _offset + 1 AS day_no",
        f"IF(_offset = 0, coalesce(`{value_col}`, 0), 0) AS `{value_col}`",
    )
