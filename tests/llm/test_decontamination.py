import random
import re

import pytest

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.tables import BENCHMARK
from tests.helpers import bag, final_plan, count_shuffled_rows, table
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, words


def test_finds_sample_leaks_without_python_udfs(spark, sample_dir, sample):
    texts = sample("documents", "text")
    flagged = queries.benchmark_leaks(spark, sample_dir)
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in brute_force.find_contamination(
            texts, sample("benchmark", "text")
        )
    }
    assert contaminated_ids and bag(flagged.select("doc_id", "contaminated")) == bag(
        (doc_id, doc_id in contaminated_ids) for doc_id in texts
    )
    assert not re.search("Python|Pandas|Arrow", final_plan(flagged))


@pytest.mark.parametrize(
    "threshold, index_bytes", [("0.8", 10**9), ("0.5", 0), ("1.0", 10**9)]
)
def test_partial_leaks_of_varying_size_match_brute_force(
    spark, many_tasks, monkeypatch, threshold, index_bytes
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", index_bytes)
    rng = random.Random(14)
    items = [words(rng, size) for size in (5, 6, 9, 14, 20, 21, 37, 70, 300)]
    texts = [
        [
            *words(rng, padding),
            *item[: round(fraction * (len(item) - 4)) + 4],
            *words(rng, padding),
        ]
        for item in items
        for fraction in (0.4, 0.5, 0.75, 0.8, 0.85, 1)
        for padding in (0, 1000)
    ]
    items, texts = (
        {key: " ".join(tokens) for key, tokens in enumerate(corpus)}
        for corpus in (items, texts)
    )
    leaks = decontamination.find_leaks(
        documents(spark, texts.items()),
        table(spark, BENCHMARK, items.items()),
        float(threshold),
    )
    assert bag(leaks) == bag(brute_force.find_contamination(texts, items, threshold))


def test_finds_short_and_unsegmented_items(spark):
    # The questions and the documents that quote them are synthetic.
    items = [
        "Who painted Las Meninas?",
        "世界上最高的山峰叫什么名字，它位于哪个国家？",
        "Kato",
        "2 + 2",
        "one two three four five",
    ]
    texts = [f"Quiz: {item.upper()} Think first." for item in items]
    texts += [
        "Who painted Las Vegas?",
        f"请回答{items[1]}谢谢",
        "世界上最高的楼",
        "Katomi",
        "kato",
        "one two three four",
    ]
    items, texts = dict(enumerate(items)), dict(enumerate(texts))
    leaks = decontamination.find_leaks(
        documents(spark, texts.items()), table(spark, BENCHMARK, items.items())
    )
    expected = brute_force.find_contamination(texts, items)
    assert bag(leaks) == bag(expected) and [doc_id for doc_id, _, _ in expected] == [
        0,
        1,
        2,
        3,
        4,
        6,
        9,
    ]


def test_shuffles_only_signature_hashes_without_broadcast(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_INDEX_BYTES", 0)
    rng = random.Random(15)
    items = [" ".join(words(rng, 7)) for _ in range(20)]
    docs = documents(spark, [" ".join([*words(rng, 5000), item]) for item in items])
    benchmark = table(spark, BENCHMARK, enumerate(items))
    signatures = decontamination._build_item_signatures(
        decontamination._build_shingle_sets(benchmark, 5), 0.8
    )
    texts = docs.selectExpr("doc_id", decontamination.DIGEST_EXPR, "text")
    assert (
        0
        < count_shuffled_rows(
            decontamination._count_signature_hits(
                texts, signatures, decontamination._shingles_sql(5)
            )
        )
        < 500
    )


def test_shared_template_causes_no_missed_leaks_and_few_signature_hits(spark):
    rng = random.Random(16)
    template = words(rng, 40)
    items = [[*template, *words(rng, size)] for size in [2, 5, *[15] * 60]]
    items += [items[2]] * 300
    texts = [[*words(rng, 30), *template] for _ in range(20)] + [
        items[2],
        items[3][:-9],
        items[4][:-12],
    ]
    items, texts = (
        {key: " ".join(tokens) for key, tokens in enumerate(corpus)}
        for corpus in (items, texts)
    )
    docs = documents(spark, texts.items())
    benchmark = table(spark, BENCHMARK, items.items())
    assert bag(decontamination.find_leaks(docs, benchmark)) == bag(
        brute_force.find_contamination(texts, items)
    )

    signatures = decontamination._build_item_signatures(
        decontamination._build_shingle_sets(benchmark, 5), 0.8
    )
    template_docs = docs.where("doc_id < 20").selectExpr(
        "doc_id", decontamination.DIGEST_EXPR, "text"
    )
    assert (
        decontamination._count_signature_hits(
            template_docs, signatures, decontamination._shingles_sql(5)
        ).count()
        == 20 * 2
    )


def test_flags_document_containing_entire_benchmark(spark):
    rng = random.Random(17)
    items = [" ".join(words(rng, 12)) for _ in range(20_000)]
    docs = documents(spark, ["\n".join(items)])
    benchmark = table(spark, BENCHMARK, enumerate([*items, items[0]]))
    assert decontamination.flag_contaminated(docs, benchmark).collect() == [
        (0, True, 20_001, 0, 1.0)
    ]


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    long_doc_tail, duplicate_tail, null_id_tail = (
        " ".join(EDGE_CASE_ROWS[i][1].split()[-12:]) for i in (6, 8, 10)
    )
    rows = [
        (1, long_doc_tail.upper().replace(" ", ", ")),
        (3, duplicate_tail),
        (2, duplicate_tail),
        (2, duplicate_tail),
    ]
    items = table(
        spark,
        BENCHMARK,
        [*rows, (None, null_id_tail), (4, None), (5, ""), (6, "34 = 46"), (7, "?")],
    )

    flagged = decontamination.flag_contaminated(odd_docs, items).collect()
    expected = [
        (6, True, 1, 1, 1.0),
        (8, True, 2, 2, 1.0),
        (8, True, 2, 2, 1.0),
        (None, True, 1, None, 1.0),
    ]
    expected.append((3, True, 1, 6, 1.0))
    assert len(flagged) == len(EDGE_CASE_ROWS) and bag(
        row for row in flagged if row.contaminated
    ) == bag(expected)
    clean_docs = decontamination.drop_contaminated(odd_docs, items)
    assert clean_docs.columns == odd_docs.columns
    assert bag(row[:4] for row in clean_docs.collect()) == bag(
        [
            *EDGE_CASE_ROWS[:3],
            *EDGE_CASE_ROWS[4:6],
            EDGE_CASE_ROWS[7],
            EDGE_CASE_ROWS[11],
        ]
    )

    assert decontamination.find_leaks(no_docs, items).collect() == []
    assert decontamination.find_leaks(odd_docs, items.limit(0)).collect() == []
