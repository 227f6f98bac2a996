"""Queries that run each operator with its production parameters on the full tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from tallyhouse.llm import (
    collocations,
    decontamination,
    fill_in_middle,
    jaccard_join,
    language_id,
    licenses,
    near_duplicates,
    packing,
    quality_model,
    quality_rules,
    sharding,
    token_counts,
)
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS
from tallyhouse.llm.tokenizing import read_tokenizer
from tallyhouse.session import repartition_small_scan, store
from tallyhouse.sources.inputs import read_input

SHARDS = 8
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
# Hold out one third of the documents from language identification training.
HOLDOUT_CONDITION = "crc32(STRING(doc_id)) % 3 <=> 1"
JOIN_SIMILARITY = jaccard_join.Similarity(threshold=0.9, shingle_words=3)
PHRASES_PER_LANGUAGE = 2000
INFILLING_SEED = 7


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return near_duplicates.find_near_duplicate_classes(_read_documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and keeping identical texts together."""
    sharding_exprs = [f"{sharding.TEXT_KEY} AS key", f"{sharding.TEXT_SIZE} AS size"]
    docs = read_input(spark, data_dir, DOCUMENTS)
    doc_metadata = store(
        docs.selectExpr(
            "doc_id", *sharding_exprs, "crc32(coalesce(text, '')) AS text_crc32"
        )
    )
    return sharding.shard_documents(
        doc_metadata, SHARDS, col("key"), size=col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the token limit."""
    with_counts = token_counts.with_token_count(
        _read_documents(spark, data_dir), read_tokenizer(COUNTING_TOKENIZER)
    )
    return with_counts.selectExpr(
        "doc_id",
        "BIGINT(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in a training sequence and a checksum of its token ids."""
    return pack_with_checksums(read_input(spark, data_dir, DOCUMENTS)).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into training sequences and return each chunk with its token ids and their checksum."""
    chunks = packing.pack_documents(
        docs, read_tokenizer(PACKING_TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the weakly supervised quality classifier and flag whether it is kept."""
    docs = _read_documents(spark, data_dir)
    scored = quality_model.with_quality(docs, quality_model.train_quality_model(docs))
    return scored.select("doc_id", "quality_score", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the peer group outlier check."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = quality_rules.evaluate_quality_rules(_read_documents(spark, data_dir))
    return results.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family, its number of notice paragraphs and the families they confirm."""
    docs = read_input(spark, data_dir, DOCUMENTS)
    return licenses.with_licenses(docs, licenses.train_license_model(docs)).selectExpr(
        "doc_id",
        "license",
        "probability",
        "size(notices) AS n_notices",
        "array_join(array_sort(array_distinct(filter(notices, notice -> notice.confirmed).family)), ',') AS families",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark item it contains, if any."""
    docs, benchmark_items = (
        read_input(spark, data_dir, spec) for spec in (DOCUMENTS, BENCHMARK)
    )
    return decontamination.flag_contaminated(docs, benchmark_items)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labelled documents outside the holdout set."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", expr(HOLDOUT_CONDITION)
    )
    references = language_id.learn_references(docs.filter("NOT held_out"))
    return language_id.with_language(docs, references).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the lowest id in its connected component (word trigram Jaccard similarity >= 0.9)."""
    return jaccard_join.find_similarity_components(
        _read_documents(spark, data_dir), JOIN_SIMILARITY
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top phrases with count ``a``, part counts ``l`` and ``r``, and its word total ``n``."""
    phrases = collocations.find_collocations(read_input(spark, data_dir, DOCUMENTS))
    count_exprs = ["count AS a", "left_count AS l", "right_count AS r", "n_words AS n"]
    top_phrases = collocations.select_top_collocations(phrases, PHRASES_PER_LANGUAGE)
    return top_phrases.selectExpr(
        "lang", "BIGINT(rank) AS rank", "phrase", *count_exprs, "score"
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line-level fill-in-the-middle split, with hashes of the transformed and restored text."""
    infilled = fill_in_middle.with_infilling(
        _read_documents(spark, data_dir), INFILLING_SEED
    )
    return infilled.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fill_in_middle.restore_text(infilled.output, infilled.form), 256).alias(
            "restored_sha256"
        ),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_input(spark, data_dir, DOCUMENTS))
