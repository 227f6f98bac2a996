import random
import zlib

import pytest
import regex

from tallyhouse.llm import language_id, queries
from tests.helpers import bag, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose


def count_phrases(text: str, reference: str) -> int:
    """Count the phrases in a greedy longest-match parse of ``text`` against ``reference``, using substring search."""
    text, reference = (
        regex.sub(r"[^\p{L}\p{M}]+", " ", f" {raw_text}".lower())
        for raw_text in (text, reference)
    )
    n_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        start, n_phrases = stop, n_phrases + 1
    return n_phrases


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(6)
    labelled = [
        (0, generate_prose(rng, 5, lang), lang) for lang in ["ka"] * 60 + ["wel"] * 15
    ]
    unusable = [
        (1, "123", "digits"),
        (2, None, "nothing"),
        (3, generate_prose(rng, 5, "sla"), None),
    ]
    return language_id.learn_references(documents(spark, labelled + unusable))


@pytest.mark.parametrize("stretch_chars", [100, 700, language_id.STRETCH_CHARS])
def test_cross_parse_matches_naive_substring_search(monkeypatch, stretch_chars):
    monkeypatch.setattr(language_id, "STRETCH_CHARS", stretch_chars)
    rng = random.Random(7)
    han_chars = [chr(0x4E00 + offset) for offset in range(3000)]
    ref_texts = [
        generate_prose(rng, 110, "ka"),
        generate_prose(rng, 30, "wel"),
        "aab" * 40,
        "x",
        "".join(rng.choices(han_chars, k=9000)),
    ]
    texts = [
        "",
        "?",
        "ab" * 300,
        ref_texts[0],
        *(
            generate_prose(rng, n, lang)
            for n in (1, 12)
            for lang in ("ka", "wel", "sla")
        ),
    ]
    texts += [
        "aab" * 2000,
        ref_texts[4][50:5050],
        "".join(rng.choices(han_chars, k=900)),
        "a" + "?" * 900 + "b",
        "x" * 255,
    ]
    phrase_counts, _, letter_counts = language_id.cross_parse(
        texts, list(map(language_id.build_automaton, ref_texts))
    )
    assert phrase_counts.tolist() == [
        [count_phrases(text, reference) for reference in ref_texts] for text in texts
    ]
    assert len(ref_texts[0]) > 5000 and phrase_counts[3, 0] == 1
    assert letter_counts.tolist() == [sum(map(str.isalpha, text)) for text in texts]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample):
    rows = queries.predicted_languages(spark, sample_dir).collect()
    langs = sample("documents", "lang")
    assert bag(row[:2] for row in rows) == bag(
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in langs
    )
    correct = [row.lang_pred == langs[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_predicts_from_full_text_and_rejects_unseen_script(spark, references):
    rng = random.Random(8)
    mixed_text = generate_prose(rng, 12_000, "ka") + generate_prose(rng, 30_000, "wel")
    docs = documents(
        spark,
        [
            mixed_text,
            generate_prose(rng, 1, "wel").upper(),
            generate_prose(rng, 50, "sla"),
        ],
    )
    assert sorted(references) == ["ka", "wel"]
    assert values(language_id.with_language(docs, references).select("lang_pred"))[
        :2
    ] == ["wel", "wel"]
    assert values(language_id.keep_identified(docs, references).select("doc_id")) == [
        0,
        1,
    ]


def test_reference_sampling_ignores_duplicates(spark):
    rng = random.Random(9)
    rows = [(0, generate_prose(rng, 1), "ka") for _ in range(10)]
    baseline, with_duplicates = (
        language_id.learn_references(documents(spark, rows * n), sample_size=4)
        for n in (1, 30)
    )
    assert baseline == with_duplicates and baseline["ka"].count(".") == 4


def test_references_use_whole_texts_within_char_limit(spark):
    rng = random.Random(10)
    texts = [generate_prose(rng, 10) for _ in range(20)] + [generate_prose(rng, 500)]
    oversized_text = generate_prose(rng, 500, "wel")
    labelled = documents(
        spark, [*((0, text, "ka") for text in texts), (0, oversized_text, "wel")]
    )
    references = language_id.learn_references(labelled, max_total_chars=10_000)
    included = [text for text in texts if text in references["ka"]]
    assert (
        4000 < len(" ".join(included)) == len(references["ka"]) <= 5000 + len(included)
    )
    assert references["wel"] == oversized_text[:5000]


def test_breaks_ties_alphabetically(spark):
    predictions = language_id.with_language(
        documents(spark, ["abc"]), {"b": "abc", "a": "abc"}
    )
    assert predictions.select("lang_pred", "score").collect() == [("a", 0.5)]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, references):
    rows = language_id.with_language(odd_docs, references).collect()
    assert [row[:4] for row in rows] == EDGE_CASE_ROWS
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0)] * 4
    assert {row.lang_pred for row in rows[6:]} == {"ka"}
    assert sorted(language_id.learn_references(odd_docs)) == ["ka"]

    assert language_id.learn_references(no_docs) == {}
    assert language_id.with_language(no_docs, references).collect() == []
    assert set(values(language_id.with_language(odd_docs, {}).select("lang_pred"))) == {
        "und"
    }
    assert language_id.keep_identified(odd_docs, {}).count() == len(EDGE_CASE_ROWS)
