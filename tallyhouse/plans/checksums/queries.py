"""Checksums of the input tables. Group sums use partial aggregation, so no task has to collect a whole group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.functions.checksum import (
    letters_checksum,
    register_checksums,
    text_checksum,
)
from tallyhouse.sources.inputs import CONVERSATIONS, DOCUMENTS, EVENTS, read_input


def user_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-letter checksum per user, computed from the first letter of each event's type."""
    by_user = read_input(spark, data_dir, EVENTS).groupBy("user_id")
    return by_user.agg(letters_checksum(col("event_type")).alias("checksum"))


def document_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-letter checksum of each document's full text. Also registers the checksum SQL functions."""
    register_checksums(spark)
    return read_input(spark, data_dir, DOCUMENTS).select(
        "doc_id", text_checksum("text").alias("checksum")
    )


def conversation_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-letter checksum per conversation, computed from the checksums of its texts."""
    checksums = read_input(spark, data_dir, CONVERSATIONS).select(
        "conv_id", text_checksum("text").alias("letter")
    )
    return checksums.groupBy("conv_id").agg(
        count("*").alias("n_texts"), letters_checksum(col("letter")).alias("checksum")
    )
