"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, product

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyhouse.llm import expected_sql, jaccard_join, queries, signature_tree
from tallyhouse.llm.jaccard_join import Similarity, find_similarity_components
from tallyhouse.llm.shingles import count_shingles
from tallyhouse.llm.signature_tree import find_similar_pairs
from tests.helpers import bag, connect_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words

TRIGRAM_SIMILARITY = Similarity(0.9, 3)


def shingle_set(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width, 0) + 1)
        }
        if tokens
        else set()
    )


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def expected_components(rows, similarity: Similarity) -> list[tuple]:
    shingle_sets = [shingle_set(row[1], similarity.shingle_words) for row in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and is_similar(
            shingle_sets[a], shingle_sets[b], similarity.ratio
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in labels
    ]
    component_ids = [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    ]
    return list(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            component_ids,
            map(len, member_ids),
        )
    )


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int, choices: int = 10**9
) -> str:
    tokens = list(original)
    for _ in range(n_edits):
        start = rng.randrange(len(tokens) + 1)
        tokens[start : start + rng.randint(0, 1)] = [
            f"w{rng.randrange(choices)}"
        ] * rng.randint(0, 1)
    return " ".join(tokens)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(9, 10), Fraction(1)])
def test_dual_tree_traversal_matches_brute_force(threshold):
    rng = random.Random(1)
    left, right = (
        [set(rng.sample(range(12), rng.randint(1, 12))) for _ in range(n)]
        for n in (90, 17)
    )
    sides = [pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right)]
    self_join_pairs = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if is_similar(left[a], left[b], threshold)
    ]
    cross_pairs = [
        (a, b)
        for a, b in product(range(90), range(17))
        if is_similar(left[a], right[b], threshold)
    ]
    assert bag(map(sorted, zip(*find_similar_pairs(sides[:1], threshold)))) == bag(
        self_join_pairs
    )
    assert bag(zip(*find_similar_pairs(sides, threshold))) == bag(cross_pairs)


def test_traversal_prunes_most_pairs_at_internal_nodes(monkeypatch):
    pair_counts = []
    original_filter = signature_tree._promising
    monkeypatch.setattr(
        signature_tree,
        "_promising",
        lambda *args: pair_counts.append(len(args[1])) or original_filter(*args),
    )
    duplicate_sets = pa.array(
        [list(range(n // 2 * 50, n // 2 * 50 + 50)) for n in range(1024)]
    )
    assert len(find_similar_pairs([duplicate_sets], Fraction(9, 10))[0]) == 512
    assert sum(pair_counts) < 5 * 1024


@pytest.mark.parametrize(
    "similarity",
    [TRIGRAM_SIMILARITY, Similarity(0.5, 1), Similarity(0.8, 2), Similarity(1.0, 2)],
)
def test_similar_texts_always_share_a_blocking_key(similarity):
    rng, variant_groups = random.Random(2), []
    for size in [*range(1, 140), 255, 256, 500]:
        original = [f"w{n}" for n in rng.sample(range(10**6), size)]
        cutoff = int(size * similarity.threshold)
        variant_groups.append(
            [" ".join(original[:stop]) for stop in (size, cutoff, cutoff + 1)]
            + [apply_random_edits(rng, original, 2)]
        )
    for variants in variant_groups:
        keys = [
            set(row["keys"])
            for row in similarity.part_keys(pa.array(variants)).to_pylist()
        ]
        shingle_sets = [
            shingle_set(text, similarity.shingle_words) for text in variants
        ]
        for a, b in combinations(range(len(variants)), 2):
            assert keys[a] & keys[b] or not is_similar(
                shingle_sets[a], shingle_sets[b], similarity.ratio
            )


@pytest.mark.parametrize("block_texts", [6, 768])
def test_components_match_brute_force(spark, block_texts):
    rng, texts = random.Random(3), []
    for size, n_copies in [(1, 4), (2, 6), (12, 10), (60, 80), (130, 120), (600, 10)]:
        original = words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, 2 + size // 25), choices=3)
            for _ in range(n_copies)
        ]
    chain = words(rng, 160)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 60, 4)]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert bag(
        find_similarity_components(
            documents(spark, rows), TRIGRAM_SIMILARITY, block_texts
        )
    ) == bag(expected_components(rows, TRIGRAM_SIMILARITY))


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    numbers = [str(n) for n in range(12)]
    texts = [
        " ".join(numbers),
        "\t".join(numbers[:11]),
        " ".join(numbers[2:]),
        "Ab É",
        "aB  É\n",
        "ab é",
        " ",
        " ",
    ]
    actual = (
        find_similarity_components(documents(spark, texts), TRIGRAM_SIMILARITY)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 3, 5, 6, 7]
    assert [row.n_shingles for row in actual] == [10, 9, 8, 1, 1, 1, 0, 0]


def test_near_duplicates_and_templates_skip_tiling(spark, monkeypatch):
    rng = random.Random(4)
    tile_input_counts = []
    original_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda *args: tile_input_counts.append(args[0].count())
        or original_tiles(*args),
    )
    original = words(rng, 200)
    template = words(rng, 200)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1500)]
    texts += [
        " ".join(f"{n}-{k}" if k % 35 == 9 else word for k, word in enumerate(template))
        for n in range(1500)
    ]
    sizes = (
        find_similarity_components(
            documents(spark, texts), TRIGRAM_SIMILARITY, block_texts=64
        )
        .groupBy("component_size")
        .count()
    )
    assert bag(sizes) == bag([(1500, 1500), (1, 1500)]) and tile_input_counts == [0]


def test_regrouping_splits_template_with_repeated_variants_without_losing_edges(
    spark, monkeypatch
):
    rng = random.Random(5)
    tile_row_counts = []
    original_regroup = jaccard_join._regrouped

    def regroup_spy(members, shingle_sets, similarity, block_texts):
        regrouped = original_regroup(members, shingle_sets, similarity, block_texts)
        tile_row_counts.extend(
            jaccard_join._tiles(df, shingle_sets, block_texts).count()
            for df in (members, regrouped)
        )
        return regrouped

    monkeypatch.setattr(jaccard_join, "_regrouped", regroup_spy)
    template = list(enumerate(words(rng, 100)))
    pages = [
        [f"v{rng.randrange(150)}" if k % 30 == 9 else word for k, word in template]
        for _ in range(800)
    ]
    rows = list(
        enumerate(
            [
                *map(" ".join, pages),
                *(apply_random_edits(rng, page, 1) for page in pages[:40]),
            ]
        )
    )
    expected = expected_components(rows, TRIGRAM_SIMILARITY)
    assert bag(
        find_similarity_components(
            documents(spark, rows), TRIGRAM_SIMILARITY, block_texts=32
        )
    ) == bag(expected)
    count_before, count_after = tile_row_counts
    assert (
        sum(size > 1 for *_, size in expected) >= 80 and count_after < count_before / 10
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "1 AS keys", "2 AS n_shingles", "3 AS component")
    assert bag(find_similarity_components(docs, TRIGRAM_SIMILARITY)) == bag(
        expected_components(EDGE_CASE_ROWS, TRIGRAM_SIMILARITY)
    )
    assert find_similarity_components(no_docs).collect() == []


def test_shingles_span_chunk_boundaries_in_long_text():
    texts = [
        "a b",
        " ".join(f"é{n % 400_000}" for n in range(500_000)),
        "",
        "x" * 3_000_000 + " y z w",
    ]
    _, counts, sizes = count_shingles(pa.array(texts), 3, pc.ascii_lower)
    assert sizes.tolist() == [1, 400_000, 0, 2] and counts.sum() == 1 + 499_998 + 2


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(expected_sql.SIMILAR_DOCUMENTS_SQL)
    actual = queries.similar_documents(spark, sample_dir)
    assert actual.columns == expected.columns and bag(actual) == bag(
        expected.fetchall()
    )
