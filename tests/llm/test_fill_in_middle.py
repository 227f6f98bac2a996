"""Tests for fill-in-the-middle, checked against a regex-based reference implementation."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallyhouse.llm import expected_sql, queries
from tallyhouse.llm.fill_in_middle import (
    FenwickTree,
    Sentinels,
    restore_text,
    with_infilling,
)
from tests.helpers import bag, connect_duckdb, final_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents

RESULT_COLUMNS = ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"]
PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S+\s*|\s+",
    "character": r"(?s).",
}


def infill(doc_id, text, seed=0, unit="line", fim_percent=100, spm_percent=50) -> tuple:
    text = text or ""
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    units = re.findall(PATTERNS[unit], text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= fim_percent:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < spm_percent:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("size", [1, 2, 7, 8, 100])
def test_fenwick_tree_prefix_sums_and_search_match_cumsum(size):
    counts = np.random.default_rng(size).integers(0, 3, (size, 2))
    tree = FenwickTree(counts)
    prefix_sums = np.pad(counts.cumsum(axis=0), [(1, 0), (0, 0)])
    assert (tree.sums_before(np.arange(size + 1)) == prefix_sums).all()
    targets = np.arange(prefix_sums[-1, 0] + 2)
    indices, sums = tree.descend(targets)
    assert (indices == prefix_sums[:, 0].searchsorted(targets, "right") - 1).all() and (
        sums == prefix_sums[indices]
    ).all()


@pytest.mark.parametrize("unit", PATTERNS)
@pytest.mark.parametrize("block_bytes", [1, 5, 128])
def test_splits_match_brute_force_and_round_trip(spark, unit, block_bytes):
    rng = random.Random(block_bytes)
    texts = [
        "".join(rng.choices("ab \n\n\r\té語🌶<>PSM", k=rng.choice([0, 1, 2, 9, 300])))
        for _ in range(400)
    ]
    options = {"seed": 3, "unit": unit, "fim_percent": 90, "spm_percent": 30}
    infilled = with_infilling(
        documents(spark, texts), block_bytes=block_bytes, **options
    )
    assert bag(infilled.select(RESULT_COLUMNS)) == bag(
        infill(*row, **options) for row in enumerate(texts)
    )
    assert infilled.filter(
        restore_text(infilled.output, infilled.form) != infilled.text
    ).isEmpty()
    assert not infilled.filter("middle_chars = 0 AND n_units > 1").isEmpty()


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    infilled = with_infilling(
        odd_docs.selectExpr("*", "1 AS form", "2 AS output", "3 AS n_units")
    )
    assert bag(infilled.select(RESULT_COLUMNS)) == bag(
        infill(*row[:2]) for row in EDGE_CASE_ROWS
    )
    assert set(odd_docs.columns) < set(infilled.columns)
    assert with_infilling(no_docs).collect() == []


def test_splits_very_long_text_without_shuffle(spark):
    rows = [(1, "é\n\n" * 2_000_000), (2, "語" * 2_000_000), (3, "a<M>b\n")]
    infilled = with_infilling(documents(spark, rows)).select(RESULT_COLUMNS)
    assert bag(infilled) == bag(infill(*row) for row in rows)
    assert "Exchange" not in final_plan(infilled)


@pytest.mark.parametrize(
    "marks",
    [("<a>", "<a>", "<b>"), ("ab", "bc", "x"), ("aa", "b", "c"), ("", "b", "c")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = connect_duckdb(sample_dir).sql(expected_sql.INFILLED_DOCUMENTS_SQL)
    infilled = queries.infilled_documents(spark, sample_dir)
    assert infilled.columns == expected.columns and bag(infilled) == bag(
        expected.fetchall()
    )
