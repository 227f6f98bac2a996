"""Size-balanced sharding using minimax contiguous partitioning.

Rows are sorted by group key and split into contiguous shards so that the largest shard is as small as possible. The
minimum capacity is found by binary search with a greedy feasibility check.

The search runs on aggregated key ranges instead of collecting every group, and assumes a range can be split anywhere.
Only ranges that contain a shard boundary are re-aggregated into finer ranges, until every boundary falls between two
groups. Splittable ranges are a relaxation of the problem, so a solution that splits none of them is optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from tallyhouse.functions.sql import sql_name
from tallyhouse.operators.ordering import with_row_number

# Each refinement splits a range into at most 2 ** RANGE_BITS + 1 subranges.
RANGE_BITS = 10

TEXT_KEY = "xxhash64(text)"
TEXT_SIZE = "BIGINT(coalesce(octet_length(text), 0)) + 1"


class KeyRange(NamedTuple):
    """The group keys from ``first`` to ``last`` inclusive, with their total size and row count."""

    first: int
    last: int
    size: int = 0
    rows: int = 0


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    range_bits: int = RANGE_BITS,
    size: Column | None = None,
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 byte length plus 1) and consecutive, zero-based ``shard`` and ``slot`` numbers.

    ``group_key`` is an integer sort key; rows with the same key always share a shard, and null keys sort first.
    It defaults to a hash of the text, which shuffles the corpus and keeps identical texts together. Within a group,
    slots are ordered by ``doc_id``, and each duplicate row gets its own slot. A null text has size 1. If both a key and
    a positive ``size`` are given, no text column is needed, so shards can be planned without shuffling the text.

    A group larger than the capacity the other shards need gets its own shard, and the others are balanced without it.
    A shard is empty only if there are fewer groups than shards.
    """
    if n_shards < 1:
        raise ValueError("shards must be at least 1")
    key = (
        expr(TEXT_KEY)
        if group_key is None
        else coalesce(group_key.cast("bigint"), lit(-(2**63)))
    )
    keyed = docs.select(
        struct(*map(sql_name, docs.columns)).alias("row"),
        key.alias("key"),
        (expr(TEXT_SIZE) if size is None else size.cast("bigint")).alias("size"),
    )
    ordered = with_row_number(
        keyed, "serial", ["key", "row.doc_id"], start=0, wide=True
    )

    offsets = _compute_shard_offsets(ordered, n_shards, range_bits)
    shard = _shard_for_row_number(offsets, 0, len(offsets))
    new_cols = {
        "size": col("size"),
        "shard": shard,
        "slot": col("serial") - lit(offsets)[shard],
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_cols
    ]
    return ordered.select(
        *passthrough_cols, *(column.alias(name) for name, column in new_cols.items())
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of ``shard_documents`` as Parquet partitioned by shard, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_minimax_boundaries(ranges: Sequence[KeyRange], n_shards: int) -> list[int]:
    """Return the cumulative size at the end of each shard, using the smallest capacity that fits in ``n_shards``."""
    prefix_sums = list(accumulate((key_range.size for key_range in ranges), initial=0))

    def pack(capacity: int) -> list[int]:
        boundaries = [0]
        for remaining_shards in reversed(range(n_shards)):
            if boundaries[-1] == prefix_sums[-1]:
                break
            end = min(
                boundaries[-1] + capacity,
                prefix_sums[max(len(ranges) - remaining_shards, 0)],
            )
            index = bisect_right(prefix_sums, end) - 1
            if index < len(ranges) and ranges[index].first == ranges[index].last:
                end = prefix_sums[index]
            boundaries.append(
                end
                if end > boundaries[-1]
                else prefix_sums[bisect_right(prefix_sums, boundaries[-1])]
            )
        return boundaries[1:]

    capacities = range(1, prefix_sums[-1] + 1)
    return pack(
        capacities[
            bisect_left(
                capacities,
                True,
                key=lambda capacity: pack(capacity)[-1] == prefix_sums[-1],
            )
        ]
    )


def _compute_shard_offsets(
    ordered: DataFrame, n_shards: int, range_bits: int
) -> list[int]:
    """Return the starting row offset of each shard."""
    ranges = _split_range(ordered, [KeyRange(-(2**63), 2**63 - 1)], range_bits)
    while ranges:
        prefix_sums = list(
            accumulate((key_range.size for key_range in ranges), initial=0)
        )
        boundaries = find_minimax_boundaries(ranges, n_shards)[:-1]
        indexes = [bisect_right(prefix_sums, boundary) - 1 for boundary in boundaries]
        to_split = {
            ranges[index]
            for index, boundary in zip(indexes, boundaries)
            if prefix_sums[index] < boundary
        }
        # The trailing ranges are reserved to avoid empty shards, so each must be refined to a single group.
        to_split |= {
            key_range
            for key_range in ranges[-n_shards:]
            if key_range.first < key_range.last
        }
        if not to_split:
            row_offsets = list(
                accumulate((key_range.rows for key_range in ranges), initial=0)
            )
            return [0, *(row_offsets[index] for index in indexes)]
        ranges = sorted(
            [
                *(set(ranges) - to_split),
                *_split_range(ordered, sorted(to_split), range_bits),
            ]
        )
    return [0]


def _split_range(
    ordered: DataFrame, ranges: Sequence[KeyRange], range_bits: int
) -> list[KeyRange]:
    when_clauses = " ".join(
        f"WHEN key BETWEEN {key_range.first}L AND {key_range.last}L "
        f"THEN struct({i}, shiftright(key, {max((key_range.last - key_range.first).bit_length() - range_bits, 0)}))"
        for i, key_range in enumerate(ranges)
    )
    subranges = (
        ordered.selectExpr("key", "size", f"CASE {when_clauses} END AS part")
        .filter("part IS NOT NULL")
        .groupBy("part")
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    return sorted(KeyRange(*row) for row in subranges.drop("part").collect())


def _shard_for_row_number(offsets: Sequence[int], low: int, high: int) -> Column:
    if high - low == 1:
        return lit(low)
    middle = (low + high) // 2
    left = _shard_for_row_number(offsets, low, middle)
    right = _shard_for_row_number(offsets, middle, high)
    return when(col("serial") < offsets[middle], left).otherwise(right)
