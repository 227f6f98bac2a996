"""Pack documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of a few megabytes, which is the only time they are shuffled. One task
tokenizes a group, splits documents that exceed the sequence length, and places the pieces, longest first, in the first
sequence with enough space. A tournament tree over the remaining capacities finds that sequence in logarithmic time.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, rpad, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.encoding import TOKEN_DTYPE, Encoder
from tallyhouse.llm.texts import ROW_BYTES, readable
from tallyhouse.llm.tokenizing import WorkerSingleton
from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.session import get_shuffle_partitions

# Duplicates of a row are spread across groups once they exceed 1 / HEAVY_SHARE of the target group size.
HEAVY_SHARE = 4

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
    }
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    ids: bytes
    doc_tokens: int


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    sequence_length: int,
    end_id: int,
    group_bytes: int = 4 * 2**20,
    seed: int = 0,
    cache_bytes: int = 40 * 2**20,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with the columns of ``PIECES_SCHEMA``.

    Each input row, including duplicates, is one document: its token ids followed by ``end_id``, so null or empty text
    yields only ``end_id``. Documents are split only at multiples of ``sequence_length``. ``ids`` holds a piece's token
    ids as little-endian uint32, ``start`` is its token offset in the document, and ``offset`` is its token offset in
    the sequence. Sequence ids are unique but not consecutive. Ties between pieces are broken by lowest ``doc_id``, so
    the result does not depend on input partitioning. Long texts are encoded in chunks, and each worker's word cache
    is limited to ``cache_bytes``.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    texts = docs.select(col("doc_id").cast("bigint"), readable("text").alias("text"))
    partitioned = partition_into_groups(texts, group_bytes, seed)
    encoder = WorkerSingleton(docs.sparkSession, Encoder, tokenizer_json, cache_bytes)
    end_token_bytes = np.array([end_id], TOKEN_DTYPE).tobytes()

    def pack_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pieces = (
            piece
            for batch in batches
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.get().encode(batch["text"])
            )
            for piece in _split_document(doc_id, ids + end_token_bytes, sequence_length)
        )
        next_sequence_id = key[0].as_py() << 32
        for piece_batch in _batch_pieces(pieces, 4 * group_bytes):
            piece_batch.sort(
                key=lambda piece: (
                    -piece.length,
                    piece.doc_id or 0,
                    piece.start,
                    piece.ids,
                )
            )
            bins, offsets = first_fit(
                [piece.length for piece in piece_batch], sequence_length
            )
            columns = [
                *map(list, zip(*piece_batch)),
                [next_sequence_id + bin_index for bin_index in bins],
                offsets,
            ]
            yield pa.record_batch(columns, PIECES_SCHEMA)
            next_sequence_id += max(bins) + 1
        # Workers are reused across jobs and would otherwise hold their peak memory while idle.
        pa.default_memory_pool().release_unused()

    return partitioned.groupBy("group").applyInArrow(
        pack_group, from_arrow_schema(PIECES_SCHEMA)
    )


def partition_into_groups(
    texts: DataFrame, group_bytes: int, seed: int = 0
) -> DataFrame:
    """Return ``doc_id`` and ``text``, partitioned by a pseudorandom ``group`` of about ``group_bytes``.

    Groups are assigned by row hash, so task retries are deterministic. Rows with enough duplicates to skew a group
    are aggregated to a count, and their copies are distributed round-robin across consecutive groups.
    """
    rows = texts.withColumn("draw", xxhash64(lit(seed), "doc_id", "text"))
    size_expr = f"octet_length(text) + {ROW_BYTES // 8}"
    hash_stats = rows.groupBy("draw").agg(
        count("*").alias("copies"), expr(f"sum({size_expr}) AS bytes")
    )
    is_skewed = f"copies > 1 AND bytes > {group_bytes // HEAVY_SHARE}"
    total_bytes, has_skew = hash_stats.selectExpr(
        "sum(bytes)", f"any({is_skewed})"
    ).first()
    num_groups = math.ceil((total_bytes or 1) / group_bytes)
    num_partitions = min(num_groups, get_shuffle_partitions(texts.sparkSession))
    group_expr = f"INT(pmod(draw, {num_groups})) AS group"
    if not has_skew:
        return rows.selectExpr("doc_id", "text", group_expr).repartitionById(
            num_partitions, "group"
        )

    skewed_keys = broadcast_if_small(hash_stats.where(is_skewed).select("draw"))
    regular_rows = join_lookup(rows, skewed_keys, ["draw"], how="left_anti").selectExpr(
        "doc_id", "text", group_expr, "1L AS copies"
    )
    skewed_counts = (
        join_lookup(rows, skewed_keys, ["draw"], how="left_semi")
        .groupBy(rows.columns)
        .count()
    )
    salted_rows = skewed_counts.withColumn(
        "turn", expr(f"explode(sequence(0, least(count, {num_groups}) - 1))")
    ).selectExpr(
        "doc_id",
        "text",
        f"INT((pmod(draw, {num_groups}) + turn) % {num_groups}) AS group",
        f"(count - turn + {num_groups - 1}) DIV {num_groups} AS copies",
    )
    partitioned = regular_rows.unionByName(salted_rows).repartitionById(
        num_partitions, "group"
    )
    return partitioned.withColumn("copies", expr("explode(sequence(1, copies))")).drop(
        "copies"
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, padded ``ids``, and piece ``lengths`` for the attention mask."""
    padding = lit(np.array([pad_id], TOKEN_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, length, ids))) AS parts"))
        .withColumn(
            "ids",
            expr("aggregate(parts, X'', (so_far, part) -> concat(so_far, part.ids))"),
        )
        .withColumn("ids", rpad("ids", sequence_length * TOKEN_DTYPE.itemsize, padding))
        .selectExpr("sequence_id", "ids", "parts.length AS lengths")
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, into the first bin with enough space, and return the bin indices and offsets.

    Uses a tournament tree: each leaf holds a bin's free space, and each internal node the maximum of its two children.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _split_document(
    doc_id: int | None, ids: bytes, sequence_length: int
) -> Iterator[Piece]:
    doc_tokens = len(ids) // TOKEN_DTYPE.itemsize
    for start in range(0, doc_tokens, sequence_length):
        stop = min(start + sequence_length, doc_tokens)
        yield Piece(
            doc_id,
            start,
            stop - start,
            ids[start * TOKEN_DTYPE.itemsize : stop * TOKEN_DTYPE.itemsize],
            doc_tokens,
        )


def _batch_pieces(pieces: Iterable[Piece], max_bytes: int) -> Iterator[list[Piece]]:
    """Yield a group's pieces as one batch, or as several if very long texts make the group too large for memory."""
    batch, batch_bytes = [], 0
    for piece in pieces:
        batch.append(piece)
        batch_bytes += len(piece.ids) + ROW_BYTES // 4
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
