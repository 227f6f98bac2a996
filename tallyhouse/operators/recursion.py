"""Recursive queries that terminate through deduplication, like SQL's ``WITH RECURSIVE ... UNION``.

Spark's recursive CTEs only support ``UNION ALL`` up to a fixed depth, so they fail on cycles and long chains.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from tallyhouse.operators.joins import (
    MAX_BROADCAST_BYTES,
    join_many_to_many,
    join_lookup,
    estimate_size_sql,
)
from tallyhouse.operators.key_set import KeySet
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.updates import union_all
from tallyhouse.session import materialize, store

# Iteration results are compacted in tiers, this many tables at a time, to keep query plans small.
MERGE_FAN_IN = 8

# After this many iterations, a search starts doubling the number of hops it covers per iteration.
SINGLE_HOP_ITERATIONS = 8
# Doubling continues while the path table stays within this multiple of the edge count, or within this row count.
PATHS_PER_EDGE = 8
SMALL_PATH_COUNT = 1_000_000


class _Found(NamedTuple):
    rows: DataFrame
    n_rows: int
    n_bytes: int
    n_passes: int

    @classmethod
    def of(cls, df: DataFrame, n_passes: int = 1) -> "_Found":
        # A checkpoint would inherit Spark's size estimate, whose digit count doubles with each join in a loop.
        stored = store(df)
        n_rows, n_bytes = stored.selectExpr(
            "count(*)", estimate_size_sql(stored)
        ).first()
        return cls(stored, n_rows, n_bytes, n_passes)


def iterate_to_fixpoint(
    seeds: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    key: Sequence[str] = (),
    prefer: Sequence[Column | str] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Apply ``step`` repeatedly until no new ``key`` appears, and return the ``seeds`` and all derived rows.

    The key defaults to the whole row and is compared null-safely. Deduplication keeps the row from the earliest
    iteration, breaking ties by ``prefer``. ``step`` receives only the new rows (the *frontier*), with a broadcast hint
    if they fit within ``max_broadcast_bytes``. Depth is unbounded, and each iteration's result survives executor loss.
    """
    key = list(key or seeds.columns)

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_group(df.select(seeds.columns), key, [*prefer, *seeds.columns])

    frontier = _Found.of(deduplicate(seeds))
    results = [frontier]
    while frontier.n_rows:
        is_broadcastable = frontier.n_bytes <= max_broadcast_bytes
        candidates = deduplicate(
            step(broadcast(frontier.rows) if is_broadcastable else frontier.rows)
        )
        seen_keys = union_all(result.rows.select(key) for result in results)
        if sum(result.n_bytes for result in results) <= max_broadcast_bytes:
            seen_keys = broadcast(seen_keys)
        else:
            candidates = materialize(candidates)
            seen_keys = KeySet(candidates.select(key)).filter(seen_keys)
        frontier = _Found.of(
            join_lookup(candidates, seen_keys, key, how="left_anti", nulls_match=True)
        )
        results.append(frontier)
        while (
            len(results) >= MERGE_FAN_IN
            and results[-MERGE_FAN_IN].n_passes == results[-1].n_passes
        ):
            merged = union_all(result.rows for result in results[-MERGE_FAN_IN:])
            results[-MERGE_FAN_IN:] = [
                _Found.of(merged, MERGE_FAN_IN * results[-1].n_passes)
            ]
    return union_all(result.rows for result in results)


def find_shortest_paths(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from a seed ``node`` along ``source`` to ``target`` edges, including the seeds.

    ``hops`` is the shortest path length, and ``seed`` is the lowest seed with a path of that length.
    Duplicate edges and cycles are allowed; edges with a null endpoint are ignored. Long chains take a roughly
    logarithmic number of iterations, as long as the path table stays within its size limit.
    """
    start_nodes = seeds.selectExpr("node", "0 AS hops", "node AS seed")
    return iterate_to_fixpoint(
        start_nodes,
        _BreadthFirstSearch(edges).step,
        key=["node"],
        prefer=["hops", "seed"],
    )


class _BreadthFirstSearch:
    """Breadth-first search that covers ``_span`` hops per iteration, using all shortest paths up to that length."""

    def __init__(self, edges: DataFrame):
        single_hop_paths = edges.filter("source != target").selectExpr(
            "source", "target", "1 AS length"
        )
        self._paths = store(single_hop_paths.distinct())
        self._span, self._depth, self._room = 1, 0, 0

    def step(self, frontier: DataFrame) -> DataFrame:
        if self._depth == SINGLE_HOP_ITERATIONS:
            self._room = max(PATHS_PER_EDGE * self._paths.count(), SMALL_PATH_COUNT)
        if self._room > 0:
            self._double()
        # Every shortest path to an unvisited node passes through a node at the current maximum depth.
        deepest_nodes = frontier.filter(col("hops") == self._depth).withColumnRenamed(
            "node", "source"
        )
        self._depth += self._span
        outgoing_paths = join_lookup(
            self._paths, deepest_nodes, ["source"], how="inner"
        )
        return outgoing_paths.selectExpr(
            "target AS node", "hops + length AS hops", "seed"
        )

    def _double(self) -> None:
        prefixes = self._paths.filter(col("length") == self._span).selectExpr(
            "source", "target AS middle"
        )
        suffixes = self._paths.withColumnRenamed("source", "middle")
        in_degrees, out_degrees = (
            df.groupBy("middle").agg(count("*").cast("double"))
            for df in (prefixes, suffixes)
        )
        degrees = in_degrees.toDF("middle", "arriving").join(
            out_degrees.toDF("middle", "leaving"), "middle"
        )
        self._room -= degrees.selectExpr(
            "coalesce(sum(arriving * leaving), 0)"
        ).first()[0]
        if self._room > 0:
            extended = join_many_to_many(prefixes, suffixes, ["middle"]).withColumn(
                "length", col("length") + self._span
            )
            by_endpoints = self._paths.unionByName(extended.drop("middle")).groupBy(
                "source", "target"
            )
            self._paths, self._span = (
                store(by_endpoints.agg(F.min("length").alias("length"))),
                2 * self._span,
            )
