"""Deterministic, size-limited samples for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.session import materialize


def sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` distinct ``text`` values, with a ``draw`` hash that orders them pseudo-randomly.

    The texts with the lowest hashes are selected, so the sample is unaffected by partitioning or duplicate texts.
    """
    hashed = _with_sampling_hash(docs)
    max_hash = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(sample_size)
        .agg(F.max("draw"))
        .first()[0]
    )
    return hashed.filter(col("draw") <= lit(max_hash)).dropDuplicates(["draw"])


def sample_texts_by(docs: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Stratified ``sample_texts``: sample at most ``sample_size`` texts for each non-null value of ``label_col``."""
    hashed = _with_sampling_hash(docs.filter(col(label_col).isNotNull()), label_col)
    key_cols = [label_col, "draw"]
    distinct_keys = materialize(hashed.select(key_cols).distinct())
    with_counts = distinct_keys.join(
        broadcast_if_small(distinct_keys.groupBy(label_col).count()), label_col
    )
    # Hashes are uniform, so only rows with a low expected rank need to be shuffled to their label's task.
    candidates = with_counts.filter(
        (col("draw") / 2.0**64 + 0.5) * col("count") <= 2 * sample_size + 64
    )
    sampled_keys = top_n_per_group(
        candidates, [label_col], ["draw"], sample_size
    ).select(key_cols)
    return hashed.join(
        broadcast_if_small(sampled_keys), key_cols, "left_semi"
    ).dropDuplicates(key_cols)


def _with_sampling_hash(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.filter("text != ''").select(
        *columns, "text", xxhash64("text").alias("draw")
    )
