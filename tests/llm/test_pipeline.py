from collections import Counter

import corpus_pipeline
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS
from tallyhouse.session import store
from tallyhouse.sources.inputs import read_input
from tests.helpers import write_input_file, values
from tests.llm import brute_force


def test_each_stage_processes_previous_stage_output(spark, sample_dir, sample):
    docs = read_input(spark, sample_dir, DOCUMENTS)
    stage_outputs = []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = store(stage(spark, docs, sample_dir))
        assert docs.columns == DOCUMENTS.columns
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    identified, high_quality, deduplicated, decontaminated = stage_outputs

    texts = sample("documents", "text")
    quality = sample("labels", "quality")
    assert identified.items() <= texts.items() and len(identified) >= 0.99 * len(texts)
    label_counts = Counter(quality.values())
    retained_counts = Counter(map(quality.get, high_quality))
    assert (
        retained_counts[0] <= 0.05 * label_counts[0]
        and retained_counts[1] >= 0.98 * label_counts[1]
    )
    assert (
        set(deduplicated)
        == set(brute_force.cluster_near_duplicates(high_quality).values())
        != set(high_quality)
    )
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in brute_force.find_contamination(
            deduplicated, sample("benchmark", "text")
        )
    }
    assert (
        set(decontaminated) == set(deduplicated) - contaminated_ids != set(deduplicated)
    )
    assert sorted(
        values(pack(spark, docs, sample_dir).filter("start = 0").select("doc_id"))
    ) == sorted(decontaminated)


def test_all_stages_handle_edge_case_rows(spark, odd_docs, sample_dir):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == odd_docs.columns
        docs = store(stage(spark, docs, sample_dir))
    packed_counts = Counter(values(docs.filter("start = 0").select("doc_id")))
    assert [packed_counts[doc_id] for doc_id in (0, 1, 2, 3, 6, 8, None)] == [
        0,
        0,
        0,
        0,
        1,
        1,
        2,
    ]


def test_empty_tables(spark, tmp_path):
    write_input_file(tmp_path, BENCHMARK, [])
    assert (
        corpus_pipeline.run(spark, write_input_file(tmp_path, DOCUMENTS, [])).collect()
        == []
    )
