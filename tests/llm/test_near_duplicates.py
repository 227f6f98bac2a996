import random
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import crowds, near_duplicates, queries
from tallyhouse.llm.darts import compute_dart_minhash
from tallyhouse.llm.texts import mix64
from tests.helpers import bag
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edit_indices = set(rng.sample(range(len(original)), n_edits))
    return [
        f"x{rng.random()}" if index in edit_indices else word
        for index, word in enumerate(original)
    ]


def expected_rows(texts: dict[int, str]) -> list[tuple]:
    classes = brute_force.cluster_near_duplicates(texts)
    sizes = Counter(classes.values())
    return [
        (doc_id, class_id, sizes[class_id], doc_id == class_id)
        for doc_id, class_id in classes.items()
    ]


@pytest.mark.parametrize(
    "n_elements, scale", [(3, 1), (50, 0.001), (400, 1), (20_000, 1), (10, 5000)]
)
def test_minhash_estimates_weighted_jaccard_similarity(n_elements, scale):
    weights = np.random.default_rng(3).exponential(scale, (2, n_elements))
    elements = np.tile(mix64(np.arange(n_elements, dtype=np.uint64)), 2)
    set_ids = np.repeat([0, 2], n_elements)
    first, empty, second = compute_dart_minhash(
        elements, weights.ravel(), set_ids, 3, 4000
    )
    assert np.mean(first == second) == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.03
    )
    assert np.isfinite([first, second]).all() and np.isinf(empty).all()
    unbatched = compute_dart_minhash(
        elements[:n_elements], weights[0], set_ids[:n_elements], 1, 4000
    )
    assert (unbatched == first).all()


def test_sample_duplicate_classes_match_brute_force(spark, sample_dir, sample):
    assert bag(queries.duplicate_classes(spark, sample_dir)) == bag(
        expected_rows(sample("documents", "text"))
    )


def test_chains_and_dense_groups_near_threshold_match_brute_force(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_PRODUCT", 16)
    rng = random.Random(12)
    template = words(rng, 104)
    base = words(rng, 54)
    chain = [words(rng, 80)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [
        apply_random_edits(rng, template, rng.choice([1, 2, 2, 3])) for _ in range(120)
    ]
    weighted = [["la"] * 104, ["la"] * 84, ["la"] * 30]
    texts = [
        " ".join(doc)
        for doc in [
            *chain,
            *variants,
            base,
            base[:44],
            base[11:],
            *weighted,
            ["A", "b"],
            ["a\nB"],
        ]
    ]
    rng.shuffle(texts)
    classes = near_duplicates.find_near_duplicate_classes(documents(spark, texts))
    assert bag(classes) == bag(expected_rows(dict(enumerate(texts))))


def test_large_groups_and_shared_passages_are_resolved_before_tiling(
    spark, monkeypatch
):
    rng = random.Random(13)
    original = words(rng, 150)
    passage = words(rng, 70)
    variants = [apply_random_edits(rng, original, 2) for _ in range(1000)]
    overlapping = [passage + words(rng, 14) for _ in range(1000)]
    texts = [" ".join(doc) for doc in [*variants, *[original] * 1000, *overlapping]]

    tile_row_counts = []
    build_tiles = near_duplicates._tiles

    def tiles_spy(candidates):
        tile_row_counts.append(build_tiles(candidates).count())
        return build_tiles(candidates)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    classes = near_duplicates.find_near_duplicate_classes(documents(spark, texts))
    assert bag(classes.select("doc_id", "class_id")) == bag(
        (doc_id, doc_id * (doc_id >= 2000)) for doc_id in range(3000)
    )
    assert sum(tile_row_counts) < len(texts) / 10


def generate_from_template(
    rng: random.Random, template: list[str], n_edits: int
) -> str:
    """Replace random template words, drawing from a small vocabulary so that no text has unique shingles."""
    edit_indices = set(rng.sample(range(len(template)), n_edits))
    return " ".join(
        rng.choice("xyz") if index in edit_indices else word
        for index, word in enumerate(template)
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[tuple[int, int]]:
    """Record the tile row counts before and after `split_crowds` for each near-duplicate search."""
    counts = []

    def split_spy(candidates, *args):
        split = crowds.split_crowds(candidates, *args)
        counts.append(
            tuple(near_duplicates._tiles(df).count() for df in (candidates, split))
        )
        return split

    monkeypatch.setattr(near_duplicates, "split_crowds", split_spy)
    return counts


def test_splitting_dense_group_preserves_matches(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(crowds, "CROWD_STRAYS", 0)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 16)
    rng = random.Random(14)
    template = words(rng, 120)
    edit_counts = [1, *[3, 4] * 6]
    texts = [
        generate_from_template(
            rng, template[: rng.randint(100, 120)], rng.choice(edit_counts)
        )
        for _ in range(300)
    ]
    expected = expected_rows(dict(enumerate(texts)))
    assert bag(
        near_duplicates.find_near_duplicate_classes(documents(spark, texts))
    ) == bag(expected)
    [(unsplit_count, split_count)] = tile_rows
    assert split_count < unsplit_count and 50 < sum(keep for *_, keep in expected) < 280


def test_tile_rows_scale_linearly_for_templated_documents(spark, tile_rows):
    rng = random.Random(15)
    template = words(rng, 200)
    texts = [generate_from_template(rng, template, 6) for _ in range(8000)]
    for n_texts in (4000, 8000):
        near_duplicates.find_near_duplicate_classes(documents(spark, texts[:n_texts]))
    (_, half_count), (unsplit_count, full_count) = tile_rows
    assert full_count < 2.4 * half_count and full_count < unsplit_count


def test_drop_near_duplicates_handles_edge_case_rows(odd_docs):
    deduplicated = near_duplicates.drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert bag(row[:4] for row in deduplicated.collect()) == bag(
        set(EDGE_CASE_ROWS) - {EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[2]}
    )


def test_non_null_id_is_preferred_as_class_representative(spark, no_docs):
    classes = near_duplicates.find_near_duplicate_classes(
        documents(spark, [(None, "a"), (5, "A"), (None, "b")])
    )
    assert bag(classes) == bag(
        [(None, 5, 2, False), (5, 5, 2, True), (None, None, 1, True)]
    )
    assert near_duplicates.find_near_duplicate_classes(no_docs).collect() == []
