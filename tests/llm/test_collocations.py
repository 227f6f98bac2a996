"""Tests for collocation extraction, checked against brute-force n-gram counts."""

import random
import re
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from tallyhouse.llm import collocations, expected_sql, queries
from tallyhouse.llm.collocations import (
    select_top_collocations,
    find_collocations,
    frequent_phrases,
)
from tallyhouse.llm.misra_gries import MisraGriesSummary
from tests.helpers import bag, connect_duckdb, largest_task_share, table
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

RESULT_COLUMNS = [
    "lang",
    "phrase",
    "count",
    "score",
    "left_count",
    "right_count",
    "n_words",
]


def count_phrases(rows, min_count: int, max_words: int) -> dict:
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:stop])
                    ] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def score_phrases(counts: dict) -> list[tuple]:
    scored = []
    for (lang, phrase), count in counts.items():
        words = phrase.split(" ")
        containing_counts = [
            n
            for (other_lang, other), n in counts.items()
            if other_lang == lang and f" {phrase} " in f" {other} "
        ]
        if len(words) > 1 and sum(2 * n >= count for n in containing_counts) == 1:
            splits = [
                [counts[lang, " ".join(part)] for part in (words[:k], words[k:])]
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (10**6 * count**2 // (a * b), k, a, b)
                for k, (a, b) in enumerate(splits)
            )
            scored.append((lang, phrase, count, score, left, right, counts[lang, ""]))
    return scored


@pytest.mark.parametrize("loads", [1, 3, 40])
def test_merged_summaries_keep_every_frequent_item(loads):
    items = np.random.default_rng(loads).zipf(1.1, 20_000)
    capacity = len(items) // 10 + 1
    exact_counts = Counter(items.tolist())
    partials = (
        MisraGriesSummary.of(capacity, batch, np.ones(len(batch), int))
        for batch in np.array_split(items, loads)
    )
    summary = reduce(MisraGriesSummary.merge, partials)
    assert len(summary.items) <= capacity < len(exact_counts) and 0 < summary.error < 10
    assert all(
        0 <= exact_counts[item] - count <= summary.error
        for item, count in zip(summary.items.tolist(), summary.counts)
    )
    assert {item for item, count in exact_counts.items() if count >= 10} <= set(
        summary.may_reach(10).tolist()
    )


def test_undersized_summary_raises():
    with pytest.raises(ValueError, match="too small"):
        MisraGriesSummary.of(1, np.arange(2), np.array([10, 10])).may_reach(10)


def test_scores_match_brute_force(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "new york",
        "los angeles times",
        "x\x1fy",
        "\t",
        ".",
        "\r",
        "\x85",
        "e\xa0f",
    ]
    texts = (" ".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200))
    rows = [
        (n, text, rng.choice(["ka", "und", "", None])) for n, text in enumerate(texts)
    ]
    actual = find_collocations(documents(spark, rows), min_count=4, max_words=4)
    assert bag(actual.select(RESULT_COLUMNS)) == bag(
        score_phrases(count_phrases(rows, 4, 4))
    )


def test_finds_phrase_at_min_count_spread_across_chunks(spark):
    rng = random.Random(3)
    rows = [
        (
            n,
            generate_prose(rng, 30)
            + ". just enough" * (n < 10)
            + ". too few" * (n < 9),
            "ka",
        )
        for n in range(200)
    ]
    counts = frequent_phrases(documents(spark, rows), 10, 3, chunk_bytes=10_000)
    expected = count_phrases(rows, 10, 3)
    assert ("ka", "just enough") in expected and bag(counts) == bag(
        (*key, n) for key, n in expected.items()
    )


def test_hot_row_and_long_text_are_counted_exactly_without_skew(spark):
    rng = random.Random(4)
    rows = [(1, generate_prose(rng, 3), "ka")] * 3000 + [
        (2, "to be, or not to be 🌶. " * 9000, "ka")
    ]
    docs = documents(spark, rows)
    assert largest_task_share(collocations._assign_chunks(docs, 8000)[0]) < 0.34
    expected = count_phrases(rows, 10, 3)
    assert bag(frequent_phrases(docs, 10, 3, chunk_bytes=8000)) == bag(
        (*key, n) for key, n in expected.items()
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = count_phrases(EDGE_CASE_ROWS, 2, 3)
    docs = odd_docs.selectExpr("*", "1 AS chunk", "2 AS copies", "3 AS phrase")
    assert bag(frequent_phrases(docs, 2, 3)) == bag(
        (*key, n) for key, n in expected.items()
    )
    assert select_top_collocations(find_collocations(no_docs), 5).collect() == []


def test_large_counts_score_exactly_and_ties_break_deterministically(
    spark, no_docs, monkeypatch
):
    large = 3 * 10**14 + 1
    counts = {
        "": 9 * large,
        "a": large + 1,
        "b": large,
        "z": large,
        "é": large,
        "a b": large,
        "é b": large,
        "z b": large,
    }
    counts |= {"x": 80, "y": 99, "w": 40, "x y": 60, "y w": 30, "x y w": 10}
    counts_df = table(
        spark,
        "lang string, phrase string, count bigint",
        [("ka", *item) for item in counts.items()],
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    top_phrases = (
        select_top_collocations(find_collocations(no_docs), 6)
        .orderBy("rank")
        .select("phrase", "score", "left_count")
    )
    ranked = top_phrases.collect()
    assert ranked[:3] == [
        ("z b", 10**6, large),
        ("é b", 10**6, large),
        ("a b", 999_999, large + 1),
    ]
    assert ranked[5] == ("x y w", 41_666, 80)


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(expected_sql.TOP_COLLOCATIONS_SQL)
    actual = queries.top_collocations(spark, sample_dir)
    assert actual.columns == expected.columns and bag(actual) == bag(
        expected.fetchall()
    )
