"""Top-N and min/max row selection, per group or across a whole table."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, dense_rank, row_number

TieStrategy = Literal["cut", "rank", "dense"]
_RANKING_FUNCTIONS = {"cut": row_number, "rank": F.rank, "dense": dense_rank}


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    ties: TieStrategy = "cut",
    name: str = "place",
) -> DataFrame:
    """Return the rows ranked in the top ``n`` of each group, with their rank in the column ``name``.

    Ties are broken arbitrarily (``cut``), or share a rank with gaps (``rank``) or without (``dense``). Spark applies
    the limit within each task before the shuffle, so a skewed group costs no more than many small ones.
    """
    rank = _RANKING_FUNCTIONS[ties]().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(name, rank).filter(col(name) <= n)


def first_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, partition_by, order_by, 1, name="_place").drop("_place")


def filter_max_rows(df: DataFrame, value_col: str) -> DataFrame:
    """Return all rows with the maximum value. Reads ``df`` twice to avoid ranking it in a single task."""
    return df.filter(col(value_col) == df.agg(F.max(value_col)).scalar())


def filter_min_max_rows(df: DataFrame, value_col: str) -> DataFrame:
    """Return all rows with the minimum or maximum value."""
    return df.filter(
        array_contains(
            df.agg(array(F.min(value_col), F.max(value_col))).scalar(), col(value_col)
        )
    )
