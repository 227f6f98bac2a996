"""Test token counting and sequence packing against the reference tokenizer."""

import random
import tracemalloc
import weakref
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import encoding, queries, token_counts
from tallyhouse.llm.encoding import TOKEN_DTYPE, Encoder
from tallyhouse.llm.packing import assemble_sequences, first_fit, pack_documents
from tallyhouse.llm.token_counts import (
    TokenCounter,
    build_token_length_table,
    with_token_count,
)
from tallyhouse.llm.tokenizing import Cache, PackedCache, read_tokenizer
from tests.helpers import bag, final_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents

BYTE_LEVEL, WORD_LEVEL = map(
    read_tokenizer, (queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER)
)
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0　'.!a1éΣ́",
    "'s",
    "'LL",
    "  ",
    " the",
    "<|endoftext|>",
    "<|",
    "🌶",
]


def encode_token_ids(tokenizer_json: str, texts) -> list[list[int]]:
    encoded = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [result.ids for result in encoded]


def random_texts() -> list[str]:
    """Generate synthetic texts that mix edge-case fragments with code points from across Unicode."""
    rng = random.Random(4)
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x33500, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    pools = rng.choices([FRAGMENTS, FRAGMENTS, unicode_chars], k=36_000)
    return [
        "".join(map(rng.choice, pools[start : start + 12]))
        for start in range(0, len(pools), 12)
    ]


def check_sequences(pieces, max_length: int) -> float:
    """Assert that each sequence is contiguous and fits in `max_length`, and return the overall fill ratio."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= max_length
    return sum(sequence_lengths.values()) / (len(sequence_lengths) * max_length)


def test_counts_are_exact_on_random_unicode_with_a_tiny_cache():
    texts = random_texts()
    counter = TokenCounter(BYTE_LEVEL, {" the": 1}, cache_entries=50)
    assert list(map(counter.count, texts)) == list(
        map(len, encode_token_ids(BYTE_LEVEL, texts))
    )


def test_counts_are_exact_with_minimum_chunk_size(monkeypatch):
    monkeypatch.setattr(token_counts, "STRETCH_CHARACTERS", 1)
    rng = random.Random(5)
    counter = TokenCounter(BYTE_LEVEL, {}, cache_entries=1000)
    texts = random_texts() + [
        "".join(rng.choices([*FRAGMENTS, *"山水。，,"], k=20)) for _ in range(2000)
    ]
    assert list(map(counter.count, texts)) == list(
        map(len, encode_token_ids(BYTE_LEVEL, texts))
    )


@pytest.mark.parametrize(
    "sentence", [" Some words, and 12 more.", "山高水长，风和日丽。"]
)
def test_counting_long_text_uses_bounded_memory(sentence):
    counter = TokenCounter(BYTE_LEVEL, {}, cache_entries=1000)
    repeats = 2_000_000 // len(sentence)
    text = sentence * repeats
    tracemalloc.start()
    try:
        n_tokens, (_, peak_bytes) = counter.count(text), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        n_tokens == repeats * len(encode_token_ids(BYTE_LEVEL, [sentence])[0])
        and peak_bytes < 8 * 2**20
    )


def test_cache_stays_bounded_and_retains_oldest_entries():
    cache = Cache(len, 10)
    assert [cache[str(number)] for number in range(100)] == [1] * 10 + [2] * 90
    assert cache["x" * 100] == 100 and "x" * 100 not in cache
    assert len(cache) <= 10 and "0" in cache


def test_packed_cache_is_correct_when_full_and_on_hash_collisions():
    cache = PackedCache(2000)
    rng = random.Random(1)
    cache_misses = []

    def encode_and_repeat(strings: list[str]) -> list[bytes]:
        cache_misses.extend(strings)
        return [2 * text.encode() for text in strings]

    for i in range(200):
        strings = ["", "é" * 100, *map(str, rng.sample(range(10 + i), 10))]
        assert cache.look_up(pa.array(strings), encode_and_repeat).to_pylist() == [
            2 * text.encode() for text in strings
        ]
    assert len(cache_misses) < 2000


def test_chunked_encoding_matches_tokenizer(monkeypatch):
    monkeypatch.setattr(encoding, "SLICE_BYTES", 300)
    texts = [
        "",
        " ".join(random_texts()[:500]),
        "",
        EDGE_CASE_ROWS[7][1],
        EDGE_CASE_ROWS[8][1],
    ]
    encoded = Encoder(WORD_LEVEL, cache_bytes=10**6).encode(pa.array(texts))
    assert [
        np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded
    ] == encode_token_ids(WORD_LEVEL, texts)


def test_caches_are_freed_without_the_garbage_collector():
    weak_refs = [
        weakref.ref(TokenCounter(BYTE_LEVEL, {}, 10)),
        weakref.ref(Encoder(WORD_LEVEL, 10)),
    ]
    assert [ref() for ref in weak_refs] == [None, None]


def test_token_length_table_contains_most_frequent_pre_tokens(spark):
    sample = documents(spark, ["a the the the kikutota kikutota end"])
    [ids] = encode_token_ids(BYTE_LEVEL, [" kikutota"])
    assert build_token_length_table(sample, BYTE_LEVEL, 2) == {
        " the": 1,
        " kikutota": len(ids),
    }


def test_sample_token_counts_match_tokenizer(spark, sample_dir, sample):
    texts = sample("documents", "text")
    counts = map(len, encode_token_ids(BYTE_LEVEL, texts.values()))
    expected = [
        (doc_id, len(text.encode()), count, count > 512)
        for (doc_id, text), count in zip(texts.items(), counts)
    ]
    assert bag(queries.document_tokens(spark, sample_dir)) == bag(expected)


def test_token_count_handles_edge_case_rows_without_shuffle(odd_docs, no_docs):
    counts_df = with_token_count(odd_docs, BYTE_LEVEL, table_entries=20).select(
        "doc_id", "n_tokens"
    )
    doc_ids, texts, *_ = zip(*EDGE_CASE_ROWS)
    assert bag(counts_df) == bag(
        zip(doc_ids, map(len, encode_token_ids(BYTE_LEVEL, texts)))
    )
    assert "Exchange" not in final_plan(counts_df)
    assert with_token_count(no_docs, BYTE_LEVEL).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        with_token_count(no_docs, WORD_LEVEL)


@pytest.mark.parametrize(
    "definition", [WORD_LEVEL, BYTE_LEVEL], ids=["word level", "byte level"]
)
def test_encoding_is_exact_on_random_unicode_with_a_tiny_cache(definition):
    texts = ["", *random_texts()]
    encoded = Encoder(definition, cache_bytes=5000).encode(pa.array(texts))
    assert [
        np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded
    ] == encode_token_ids(definition, texts)


def test_first_fit_matches_linear_scan():
    rng = random.Random(5)
    for count in [1, 2, 3, 8, 9, 200]:
        lengths, bin_loads, expected = (
            [rng.randint(1, 20) for _ in range(count)],
            [0] * count,
            [],
        )
        for length in lengths:
            bin_index = next(
                index for index, used in enumerate(bin_loads) if used + length <= 20
            )
            expected.append((bin_index, bin_loads[bin_index]))
            bin_loads[bin_index] += length
        assert list(zip(*first_fit(lengths, 20))) == expected


def test_packed_sample_contains_each_token_once_with_little_padding(
    spark, sample_dir, sample
):
    texts = sample("documents", "text")
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_tokens = {
        doc_id: np.array([*ids, 1], TOKEN_DTYPE)
        for doc_id, ids in zip(texts, encode_token_ids(WORD_LEVEL, texts.values()))
    }
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc_id, ids in doc_tokens.items()
        for start in range(0, len(ids), 2048)
    ]
    assert bag(piece[:5] for piece in pieces) == bag(expected)
    assert check_sequences(pieces, 2048) > 0.99


def test_multi_group_packing_of_edge_case_rows_is_independent_of_partitioning(
    odd_docs, no_docs
):
    packed, packed_repartitioned = (
        pack_documents(docs, WORD_LEVEL, 512, end_id=7, group_bytes=50_000)
        for docs in (odd_docs, odd_docs.repartition(3))
    )
    pieces, (doc_ids, texts, *_) = packed.collect(), zip(*EDGE_CASE_ROWS)
    assert bag(packed_repartitioned) == bag(pieces)
    check_sequences(pieces, 512)
    actual = [
        (p.doc_id, p.start + n, token)
        for p in pieces
        for n, token in enumerate(np.frombuffer(p.ids, TOKEN_DTYPE))
    ]
    doc_tokens = zip(doc_ids, encode_token_ids(WORD_LEVEL, texts))
    assert bag(actual) == bag(
        (doc_id, n, token)
        for doc_id, ids in doc_tokens
        for n, token in enumerate([*ids, 7])
    )
    assert pack_documents(no_docs, WORD_LEVEL, 512, end_id=7).collect() == []


def test_duplicate_rows_are_distributed_evenly_across_groups(spark):
    rows = [(0, "the same row again")] * 1001 + [
        (doc_id, f"row number {doc_id}") for doc_id in range(1, 2000)
    ]
    pieces = pack_documents(
        documents(spark, rows), WORD_LEVEL, 64, end_id=1, group_bytes=10_000
    ).collect()
    check_sequences(pieces, 64)
    assert sorted(piece.doc_id for piece in pieces) == [doc_id for doc_id, _ in rows]
    group_counts = bag(
        (piece.sequence_id >> 32,) for piece in pieces if piece.doc_id == 0
    )
    assert (
        len(group_counts) > 8
        and max(group_counts.values()) - min(group_counts.values()) <= 1
    )


def test_sequences_are_assembled_longest_piece_first_and_padded(spark):
    packed = pack_documents(
        documents(spark, ["a", "b c", None]), WORD_LEVEL, 8, end_id=1
    )
    [[a, b, c]], [sequence] = (
        encode_token_ids(WORD_LEVEL, ["a b c"]),
        assemble_sequences(packed, 8, pad_id=9).collect(),
    )
    assert np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist() == [b, c, 1, a, 1, 1, 9, 9]
    assert sequence.lengths == [3, 2, 1]
