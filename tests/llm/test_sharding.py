import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    KeyRange,
    find_minimax_boundaries,
    shard_documents,
    write_shards,
)
from tests.helpers import bag, largest_task_share
from tests.llm.corpus import EDGE_CASE_ROWS, documents


def min_shard_capacity(sizes: list[int], n_shards: int) -> int:
    """Return the minimum possible size of the largest shard by searching all split points."""

    @cache
    def search(start: int, shards_left: int) -> int:
        if shards_left == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:end]), search(end, shards_left - 1))
            for end in range(start + 1, len(sizes) + 1)
        )

    return search(0, n_shards)


def check_shard_sizes(rows) -> list[int]:
    """Assert that shard and slot numbers are contiguous, and return the size of each shard."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    assert sorted(shards) == list(range(len(shards)))
    return [sum(row.size for row in shards[shard_id]) for shard_id in sorted(shards)]


def test_boundaries_are_optimal_with_no_empty_shards():
    rng = random.Random(2)
    for _ in range(400):
        sizes = [rng.choice([1, 1, 2, 5, 9, 60]) for _ in range(rng.randint(1, 14))]
        n_shards = rng.randint(1, 8)
        boundaries = find_minimax_boundaries(
            [KeyRange(key, key, size) for key, size in enumerate(sizes)], n_shards
        )
        assert max(
            end - start for start, end in zip([0, *boundaries], boundaries)
        ) == min_shard_capacity(sizes, n_shards)
        assert len(boundaries) == min(n_shards, len(sizes)) and boundaries[-1] == sum(
            sizes
        )


def test_refining_coarse_ranges_reaches_the_optimum(spark):
    rng = random.Random(3)
    sizes = [rng.choice([1, 3, 20, 200]) for _ in range(120)]
    docs = documents(spark, ["x" * (size - 1) for size in sizes])
    rows = (
        shard_documents(docs, 5, col("doc_id"), range_bits=2)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.doc_id for row in rows] == list(range(len(sizes)))
    assert max(check_shard_sizes(rows)) == min_shard_capacity(sizes, 5)


def test_hot_key_gets_dedicated_shard_without_task_skew(spark, many_tasks):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'same', lpad(id, 4, '0')) AS text"
    )
    sharded = shard_documents(docs, 8)
    *other_sizes, max_size = sorted(check_shard_sizes(sharded.collect()))
    assert (
        max_size == 2000 * 5
        and len(other_sizes) == 7
        and max(other_sizes) <= 4000 * 5 / 6 + 5
    )
    assert largest_task_share(sharded) < 0.3


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, sample_dir, sample):
    rows = queries.document_shards(spark, sample_dir).collect()
    texts = sample("documents", "text")
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert bag(row[:4] for row in rows) == bag(expected)
    shard_sizes = check_shard_sizes(rows)
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.05 * sum(shard_sizes) / 8
    assert set(
        Counter(
            text for text, _ in {(texts[row.doc_id], row.shard) for row in rows}
        ).values()
    ) == {1}


def test_edge_case_rows_round_trip_through_parquet(spark, odd_docs, tmp_path):
    write_shards(shard_documents(odd_docs, 3), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert bag(row[:4] for row in rows) == bag(EDGE_CASE_ROWS)
    assert sum(check_shard_sizes(rows)) == sum(
        len((row[1] or "").encode()) + 1 for row in EDGE_CASE_ROWS
    )
    assert {(row.key, row.serial, row["a.b"]) for row in rows} == {("given",) * 3}


def test_accepts_empty_input_and_rejects_zero_shards(no_docs):
    assert shard_documents(no_docs, 8).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        shard_documents(no_docs, 0)
