"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py tables/ sequences/

Each stage takes a session, the previous stage's output, and the input table directory. All but the last are filters
that return the retained rows with their values and schema unchanged. Every stage accepts empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import (
    decontamination,
    language_id,
    near_duplicates,
    quality_model,
    queries,
)
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS
from tallyhouse.session import (
    build_session,
    configure_session,
    repartition_small_scan,
    store,
)
from tallyhouse.sources.inputs import read_input


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``.

    If ``lang`` provides no labelled examples, all documents are kept.
    """
    docs = _prepare_documents(spark, docs)
    return language_id.keep_identified(docs, language_id.learn_references(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the input documents and drop those with low-quality, null or blank text."""
    docs = _prepare_documents(spark, docs)
    return quality_model.filter_prose(docs, quality_model.train_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster.

    Null, empty and blank texts form one cluster. Identical rows are kept once, and long texts are compared in full.
    """
    return near_duplicates.drop_near_duplicates(_prepare_documents(spark, docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text are kept."""
    return decontamination.drop_contaminated(docs, read_input(spark, sf_dir, BENCHMARK))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    Null or empty text yields only the end token. Long text is split into full sequences, and duplicate rows are kept.
    """
    configure_session(spark)
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", identify_languages),
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each filter's output to shared storage."""
    docs, (*filters, (_, last_stage)) = read_input(spark, sf_dir, DOCUMENTS), STAGES
    for _, stage in filters:
        docs = store(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def _prepare_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure_session(spark)
    return repartition_small_scan(docs)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
