"""Stateful scans per key, for order-dependent updates that window aggregates cannot express.

Rows are collected into sorted *blocks* of bounded size and folded with Spark's ``aggregate``, so they stay in the JVM.
A regular key fits in one block. A hot key is split into many, which are folded in parallel once their start states
are known. Those states come from folding *segments* of consecutive blocks (identified by ``_stretch``), using only
the columns that the step function reads.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    every,
    expr,
    first,
    isnotnull,
    lag,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    transform,
)

from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.operators.key_set import KeySet
from tallyhouse.operators.ordering import with_row_number
from tallyhouse.operators.updates import union_all
from tallyhouse.session import get_shuffle_partitions, store

# A key is hot if its row count exceeds the average rows per shuffle partition, clamped to this (min, max) range.
HOT_KEY_ROW_THRESHOLDS = 64, 1024
# A hot key's blocks are smaller than the threshold by this factor, so that they distribute evenly across tasks.
BLOCKS_PER_SHARE = 8
SEGMENT_ROWS = 2**18
# Number of passes that also fold a key's later segments speculatively, from predicted start states.
SPECULATIVE_PASSES = 4


def ordered_scan(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    inputs: Sequence[str],
    step: Callable[..., Column],
    initial: int | None = None,
    stretch_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Run ``state = step(state, *inputs)`` over each key's rows in order, starting from ``initial``.

    ``step`` takes and returns columns; the state is a nullable bigint. Adds ``state``, the state after each row,
    and ``is_last``, which flags each key's final row. Keys must not be null, and ``rows`` is read more than once.
    No task holds more than ``stretch_rows`` rows of one key.
    """
    other_cols = [column for column in rows.columns if column not in (key, *order)]
    scanner = _BlockScanner(
        key, [*order, *other_cols], inputs, step, lit(initial).cast("bigint")
    )
    key_counts = rows.groupBy(key).agg(F.count("*").alias("_size"))
    total_rows, max_key_rows = key_counts.selectExpr(
        "coalesce(sum(_size), 0)", "coalesce(max(_size), 0)"
    ).first()
    threshold = min(
        max(
            total_rows // get_shuffle_partitions(rows.sparkSession),
            HOT_KEY_ROW_THRESHOLDS[0],
        ),
        HOT_KEY_ROW_THRESHOLDS[1],
    )
    if max_key_rows <= threshold:
        blocks = scanner.whole_keys(rows)
    else:
        hot_keys = broadcast_if_small(
            key_counts.filter(f"_size > {threshold}").select(key)
        )
        regular_rows, hot_rows = (
            join_lookup(rows, hot_keys, [key], how=how)
            for how in ("left_anti", "left_semi")
        )
        numbered = with_row_number(hot_rows, "_serial", [key, *order])
        hot_blocks = scanner.cut_keys(
            numbered, threshold // BLOCKS_PER_SHARE, stretch_rows, max_key_rows
        )
        blocks = scanner.whole_keys(regular_rows).unionByName(hot_blocks)

    folded = blocks.withColumn(
        "_states",
        F.slice(_states(col("_rows"), col("_start"), scanner.advance), 2, threshold),
    )
    row_state_pairs = posexplode_outer(arrays_zip("_rows", "_states")).alias(
        "_number", "_pair"
    )
    return (
        folded.select(
            key, expr("IF(_is_final, size(_rows) - 1, -1) AS _last"), row_state_pairs
        )
        .selectExpr(
            key, "_pair._rows.*", "_pair._states AS state", "_number = _last AS is_last"
        )
        .select(*rows.columns, "state", "is_last")
    )


def _states(
    items: Column, start: Column, advance: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``start`` followed by the state after each item."""
    return aggregate(
        items,
        array(start).cast("array<bigint>"),
        lambda states, item: concat(
            states, array(advance(element_at(states, -1), item))
        ),
    )


@dataclass(frozen=True)
class _BlockScanner:
    """Builds blocks, each with a key, its sorted ``_rows``, a ``_start`` state and an ``_is_final`` flag."""

    key: str
    columns: Sequence[str]
    inputs: Sequence[str]
    step: Callable[..., Column]
    initial: Column

    def advance(self, state: Column, row: Column) -> Column:
        return self.step(state, *(row[name] for name in self.inputs)).cast("bigint")

    def whole_keys(self, rows: DataFrame) -> DataFrame:
        blocks = rows.groupBy(self.key).agg(self._sorted_rows())
        return blocks.withColumns({"_start": self.initial, "_is_final": lit(True)})

    def cut_keys(
        self, numbered: DataFrame, block_rows: int, stretch_rows: int, max_key_rows: int
    ) -> DataFrame:
        key_bounds = numbered.groupBy(self.key).agg(
            F.min("_serial").alias("_first"), F.max("_serial").alias("_last")
        )
        blocks_per_segment = max(stretch_rows // block_rows, 1)
        blocks = (
            join_lookup(numbered, key_bounds, [self.key], how="inner")
            .groupBy(self.key, expr(f"(_serial - _first) DIV {block_rows} AS _block"))
            .agg(self._sorted_rows(), expr("any(_serial = _last) AS _is_final"))
            .withColumn("_stretch", expr(f"_block DIV {blocks_per_segment}"))
        )
        if max_key_rows <= block_rows * blocks_per_segment:
            segments = self.fold_stretches(blocks.withColumn("_start", self.initial))
        else:
            # Unlike a checkpoint, Parquet lets each pass skip the segments it does not evaluate.
            blocks = store(
                blocks.repartitionByRange("_block").sortWithinPartitions("_block")
            )
            segments = self._chain(blocks)
        start_states = segments.select(
            self.key, "_stretch", posexplode_outer("_states")
        ).selectExpr(
            self.key,
            f"_stretch * {blocks_per_segment} + pos AS _block",
            "col AS _start",
            f"pos < {blocks_per_segment} AS _is_own",
        )
        blocks_with_start = blocks.join(
            start_states.filter("_is_own"), [self.key, "_block"]
        )
        return blocks_with_start.select(self.key, "_rows", "_start", "_is_final")

    def fold_stretches(self, blocks: DataFrame) -> DataFrame:
        """Fold each segment from its ``_start``, returning the ``_states`` before each block and after the last."""
        step_inputs = transform(
            "_rows",
            lambda row: struct(*(row[name].alias(name) for name in self.inputs)),
        )
        sorted_blocks = sort_array(
            collect_list(struct("_block", step_inputs.alias("steps")))
        ).alias("_blocks")
        segments = blocks.groupBy(self.key, "_stretch", "_start").agg(sorted_blocks)
        states = _states(
            col("_blocks.steps"),
            col("_start"),
            lambda state, block: aggregate(block, state, self.advance),
        )
        return segments.select(self.key, "_stretch", states.alias("_states"))

    def _chain(self, blocks: DataFrame) -> DataFrame:
        """Resolve the start state of every segment and return the folded segments.

        Each pass resolves at least one more segment per key. The first few passes also fold later segments
        speculatively, accepting a result only if its predicted start state proves correct. This resolves keys of any
        length when the state stops depending on earlier rows, for example after a floor or a reset. Any other state
        is inherently sequential and is propagated one segment at a time, folding each once more.
        """
        segment_key = [self.key, "_stretch"]
        window = Window.partitionBy(self.key).orderBy("_stretch")
        is_first = row_number().over(window) == 1
        resolved = []
        pending = blocks.select(segment_key).distinct()
        scheduled = pending.filter("_stretch = 0").withColumn("_start", self.initial)
        for pass_number in count(1):
            scheduled_blocks = KeySet(scheduled.select(segment_key)).filter(blocks)
            folded = pending.join(
                self.fold_stretches(scheduled_blocks.join(scheduled, segment_key)),
                segment_key,
                "left",
            )
            with_prev_state = folded.withColumn(
                "_handed", lag(element_at("_states", -1)).over(window)
            )
            start_matches = isnotnull("_states") & (
                is_first | col("_states")[0].eqNullSafe(col("_handed"))
            )
            checked = with_prev_state.withColumn("_is_true", start_matches).withColumn(
                "_is_true", every("_is_true").over(window)
            )
            checked = store(checked)
            resolved.append(checked.filter("_is_true"))
            if (unresolved := checked.filter("NOT _is_true")).isEmpty():
                return union_all(resolved)
            # Predictions alternate between the last resolved state and the previous segment's end state.
            predicted_start = (
                first("_handed").over(window) if pass_number % 2 else col("_handed")
            )
            is_scheduled = is_first | lit(pass_number <= SPECULATIVE_PASSES)
            scheduled = unresolved.select(
                *segment_key,
                predicted_start.alias("_start"),
                is_scheduled.alias("_is_due"),
            ).filter("_is_due")
            pending = unresolved.select(segment_key)

    def _sorted_rows(self) -> Column:
        return sort_array(collect_list(struct(*self.columns))).alias("_rows")
