"""Near-duplicate detection using locality-sensitive hashing (LSH) on banded DartMinHash signatures.

Two texts share an edge if the Jaccard similarity of their word shingles, weighted by frequency, reaches a threshold.
A near-duplicate class is a connected component. Every edge is verified exactly, and bucket sizes are not capped:

1. Exact duplicates collapse into one node. Nodes whose signatures match in a band share a bucket.
2. Each member (follower) is compared with its bucket's most central member (leader), and only its diff against the
   leader is stored. This resolves a group of near duplicates in linear time.
3. Where a leader's followers have different labels, those with too many unique shingles to match any other follower
   are pruned. This resolves texts that only quote the same passage, also in linear time.
4. Large groups of unresolved followers, such as templated texts, are regrouped by their rarest shingles; see
   ``crowds``.
5. The remaining outliers (followers without their group's most common label) are compared with the other followers in
   bounded-size tiles. Each tile is a matrix product of their diffs, computed in its own task, and returns a spanning
   forest, so the full list of pairs is never materialized.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    collect_set,
    count,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
)

from tallyhouse.llm.crowds import split_crowds
from tallyhouse.llm.darts import compute_dart_minhash
from tallyhouse.llm.forest import EDGES_SCHEMA, UnionFind
from tallyhouse.llm.shingles import count_shingles
from tallyhouse.llm.texts import as_lists, mix64, apply_text_udf, repeat_with_ordinals
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.session import materialize_and_coalesce, materialize, store

DIGEST_EXPR = "unhex(md5(coalesce(text, ''))) AS digest"
DOCUMENT_KEY = ["doc_id", "digest"]

# A block (one side of a tile) holds about BLOCK_TEXTS texts, or fewer if their diffs total BLOCK_SHINGLES shingles.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 2**20
SHINGLES_PER_PRODUCT = 1024
# Similar pairs are enumerated for this many texts at a time and immediately reduced to a spanning forest.
STRIP_TEXTS = 64


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_length) ** bands. With the defaults, this
    false negative rate is 5 in 100,000 at the threshold and 2 in 10 billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_length: int = 5

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH bucket keys, one hash per signature band."""
        signatures = compute_dart_minhash(
            *self._weighted_shingles(texts), len(texts), self.bands * self.band_length
        )
        salted = signatures.view(np.uint64) + mix64(
            np.arange(signatures.shape[1], dtype=np.uint64)
        )
        band_hashes = mix64(salted).reshape(-1, self.band_length).sum(axis=1)
        return as_lists(band_hashes.view(np.int64), np.full(len(texts), self.bands))

    def bags(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingles with repeats numbered, so that set Jaccard equals weighted Jaccard."""
        shingles, counts, row_indices = self._weighted_shingles(texts)
        shingle_indices, ordinals = repeat_with_ordinals(counts)
        numbered_shingles = shingles[shingle_indices].view(np.int64) + ordinals
        return as_lists(
            numbered_shingles,
            np.bincount(row_indices[shingle_indices], minlength=len(texts)),
        )

    def suffices(self, intersection_size: str, union_size: str) -> str:
        """Build a SQL predicate that checks whether the Jaccard similarity of two bags reaches the threshold."""
        return f"{intersection_size} >= {self.threshold}BD * ({union_size})"

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest over the labels of similar texts in a tile's ``low`` and ``high`` blocks."""
        blocks = [
            tile.filter(pc.field("block") == pc.field(side)) for side in ("low", "high")
        ]
        diffs = [block["difference"].combine_chunks() for block in blocks]
        left_sizes, right_sizes = (
            block["size"].to_numpy().astype(np.int64) for block in blocks
        )
        left_diff_sizes, right_diff_sizes = (
            diff.value_lengths().to_numpy() for diff in diffs
        )
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        union_find = UnionFind(
            np.concatenate([block["label"].to_numpy() for block in blocks])
        )
        overlaps = _count_overlaps(*diffs)
        for start in range(0, len(left_sizes), STRIP_TEXTS):
            chunk = slice(start, start + STRIP_TEXTS)
            size_sums = left_sizes[chunk, None] + right_sizes
            distances = (
                left_diff_sizes[chunk, None] + right_diff_sizes - 2 * overlaps[chunk]
            )
            left_indices, right_indices = np.nonzero(
                denominator * (size_sums - distances)
                >= numerator * (size_sums + distances)
            )
            union_find.link(start + left_indices, len(left_sizes) + right_indices)
        return union_find.edges()

    def _weighted_shingles(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, counts, sizes = count_shingles(
            texts, self.shingle_words, pc.utf8_lower
        )
        blank_offsets = np.cumsum(sizes)[sizes == 0]
        row_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.maximum(sizes, 1)
        )
        return (
            np.insert(shingles, blank_offsets, 0),
            np.insert(counts, blank_offsets, 1),
            row_indices,
        )


def find_near_duplicate_classes(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the lowest id in its class), ``class_size`` and ``keep`` flag.

    ``keep`` is true for exactly one row per class, even with duplicate rows. A null id is kept only if its class has
    no other id. Case and whitespace differences are ignored. A text shorter than a shingle counts as one shingle, so
    all null, empty and blank texts form one class. Long texts are shingled in chunks but compared in full.
    """
    return _assign_classes(docs, config).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_classes`` marks as ``keep``, with all their columns."""
    grouped_duplicates = (
        _assign_classes(docs, config).filter("class_size > 1").groupBy(DOCUMENT_KEY)
    )
    keep_flags = grouped_duplicates.agg(
        expr("any(keep) AS keep"), expr("every(keep) AS untouched")
    )
    duplicate_keys = broadcast_if_small(
        keep_flags.filter("NOT untouched").drop("untouched")
    )

    rows = docs.selectExpr("struct(*) AS row", "doc_id", DIGEST_EXPR)
    deduplicated = join_lookup(
        rows, duplicate_keys, DOCUMENT_KEY, how="left_anti", nulls_match=True
    )
    if not (keep_one_keys := duplicate_keys.filter("keep")).isEmpty():
        representatives = join_lookup(
            rows, keep_one_keys, DOCUMENT_KEY, how="left_semi", nulls_match=True
        ).dropDuplicates(DOCUMENT_KEY)
        deduplicated = deduplicated.unionByName(representatives)
    return deduplicated.select("row.*")


def _assign_classes(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    buckets = apply_text_udf(config.buckets, "array<bigint>", "text").alias("buckets")
    rows = store(
        docs.select("doc_id", expr(DIGEST_EXPR), buckets).withColumn(
            "row", monotonically_increasing_id()
        )
    )

    nodes = rows.groupBy("digest").agg(
        F.min("row").alias("node"), first("buckets").alias("buckets")
    )
    node_buckets = nodes.selectExpr("node", "explode(buckets) AS bucket")
    members = materialize_and_coalesce(
        join_lookup(
            node_buckets,
            node_buckets.groupBy("bucket").count().filter("count > 1"),
            ["bucket"],
            how="inner",
        )
    )
    centrality = members.groupBy("node").agg(F.sum("count").alias("centrality"))
    candidates = broadcast_if_small(
        rows.selectExpr("row AS node", *DOCUMENT_KEY).join(centrality, "node")
    )
    texts = join_lookup(
        docs.selectExpr("doc_id", DIGEST_EXPR, "text"),
        candidates,
        DOCUMENT_KEY,
        how="inner",
        nulls_match=True,
    )
    bag = apply_text_udf(config.bags, "array<bigint>", "text").alias("bag")
    bags = store(texts.dropDuplicates(["node"]).select("node", bag))
    scored_members = join_lookup(
        members, candidates.select("node", "centrality"), ["node"], how="inner"
    )
    components = _find_components(
        candidates.select("node"),
        store(_compare_to_leaders(scored_members, bags, config)),
        bags,
        config,
    )

    first_row = expr(
        "min(struct(doc_id IS NULL AS unnamed, doc_id, digest, row)) AS first"
    )
    digest_stats = rows.groupBy("digest").agg(
        F.min("row").alias("node"), count("*").alias("copies"), first_row
    )
    duplicates = join_lookup(digest_stats, components, ["node"]).filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = materialize_and_coalesce(
        duplicates.withColumn("component", coalesce("component", "node"))
    )
    classes = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    class_by_digest = join_lookup(
        duplicates.select("digest", "component"), classes, ["component"], how="inner"
    )
    return join_lookup(rows, class_by_digest, ["digest"]).selectExpr(
        *DOCUMENT_KEY,
        "coalesce(first.doc_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(first.row = row, true) AS keep",
    )


def _compare_to_leaders(
    members: DataFrame, bags: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Diff each node against its bucket leaders, returning ``added`` and ``lost`` shingles and an ``is_alike`` flag."""
    leaders = members.groupBy("bucket").agg(
        expr("max(struct(centrality, node)) AS best")
    )
    pairs = (
        join_lookup(members, leaders, ["bucket"], how="inner")
        .filter("node != best.node")
        .groupBy("node")
        .agg(collect_set("best").alias("leaders"))
        .join(bags, "node")
        .selectExpr("node", "bag", "inline(leaders) AS (centrality, leader)")
    )
    return (
        join_lookup(pairs, bags.toDF("leader", "leader_bag"), ["leader"], how="inner")
        .withColumns(
            {
                "added": array_except("bag", "leader_bag"),
                "lost": array_except("leader_bag", "bag"),
            }
        )
        .selectExpr(
            "node", "leader", "centrality", "size(bag) AS size", "added", "lost"
        )
        .withColumn(
            "is_alike", expr(config.suffices("size - size(added)", "size + size(lost)"))
        )
    )


def _find_components(
    nodes: DataFrame, followers: DataFrame, bags: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Map each ``node`` to its ``component``. Nodes matching one leader share a label and need no pairwise check."""
    best_leader = expr("max(struct(centrality, leader)).leader AS label")
    labels = broadcast_if_small(
        followers.filter("is_alike").groupBy("node").agg(best_leader)
    )

    def with_labels(df: DataFrame) -> DataFrame:
        return join_lookup(df, labels, ["node"]).withColumn(
            "label", coalesce("label", "node")
        )

    def compute_diffs(members: DataFrame) -> DataFrame:
        bag_pairs = join_lookup(
            bags.join(members, "node"),
            bags.toDF("family", "model"),
            ["family"],
            how="inner",
        )
        diff_expr = (
            "concat(array_except(bag, model), array_except(model, bag)) AS difference"
        )
        return bag_pairs.selectExpr("node", "size(bag) AS size", diff_expr)

    followers = with_labels(followers)
    leader_edges = with_labels(
        followers.filter("is_alike").selectExpr("label AS source", "leader AS node")
    )
    unresolved = split_crowds(
        _filter_unresolved_followers(followers, config),
        bags,
        config.suffices,
        compute_diffs,
        BLOCK_TEXTS,
    )
    tiles = _tiles(unresolved).groupBy("group", "low", "high")
    follower_edges = tiles.applyInArrow(
        lambda tile: config.link_tile(tile), EDGES_SCHEMA
    )
    components = connected_components(
        leader_edges.selectExpr("source", "label AS target").unionByName(follower_edges)
    )
    return join_lookup(
        with_labels(nodes), components.toDF("label", "component"), ["label"]
    ).selectExpr("node", "coalesce(component, label) AS component")


def _filter_unresolved_followers(
    followers: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Return followers that could match one with another label. ``is_stray`` flags all but the most common label."""
    multi_label_leaders = broadcast_if_small(
        followers.groupBy("leader", "label")
        .agg(count("*").alias("count"), F.min("size").alias("size"))
        .groupBy("leader")
        .agg(
            expr("max(struct(count, label)).label AS main"),
            F.min("size").alias("least"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    candidates = join_lookup(followers, multi_label_leaders, ["leader"], how="inner")
    unique_shingle_counts = (
        candidates.selectExpr("leader", "node", "explode(added) AS shingle")
        .groupBy("leader", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("leader", "node")
        .agg(count("*").alias("own"))
    )
    return materialize(
        candidates.join(unique_shingle_counts, ["leader", "node"], "left")
        .filter(
            f"own IS NULL OR {config.suffices('size - own', 'greatest(size, least + own)')}"
        )
        .selectExpr(
            "leader",
            "node",
            "label",
            "label != main AS is_stray",
            "size",
            "concat(added, lost) AS difference",
        )
        .withColumnRenamed("leader", "group")
    )


def _tiles(undecided: DataFrame) -> DataFrame:
    """Replicate each follower to every tile of its block. Outlier blocks come first and pair with every block."""
    block_fraction = f"1 / {BLOCK_TEXTS} + size(difference) / {BLOCK_SHINGLES}"
    block_counts = undecided.groupBy("group").agg(
        expr(f"ceil(sum(IF(is_stray, {block_fraction}, 0))) AS strays"),
        expr(f"ceil(sum(IF(is_stray, 0, {block_fraction}))) AS others"),
    )
    block_expr = "IF(is_stray, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), others))"
    return (
        join_lookup(
            undecided,
            broadcast_if_small(block_counts.filter("strays > 0")),
            ["group"],
            how="inner",
        )
        .withColumn("block", expr(block_expr))
        .withColumn(
            "partner",
            expr("explode(sequence(0, strays - 1 + IF(is_stray, others, 0)))"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("group", "low", "high", "block", "label", "size", "difference")
    )


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets in ``left`` and the sets in ``right``."""
    shared_values = pa.array(np.intersect1d(left.flatten(), right.flatten()))
    coordinates = [
        (
            len(side),
            side.value_parent_indices().to_numpy(),
            pc.index_in(side.flatten(), shared_values).fill_null(-1).to_numpy(),
        )
        for side in (left, right)
    ]

    def build_incidence_matrix(
        chunk: int, num_sets: int, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros(
            (num_sets, min(len(shared_values), SHINGLES_PER_PRODUCT)), np.float32
        )
        in_chunk = columns // SHINGLES_PER_PRODUCT == chunk
        matrix[rows[in_chunk], columns[in_chunk] % SHINGLES_PER_PRODUCT] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int32)
    for chunk in range(-(-len(shared_values) // SHINGLES_PER_PRODUCT)):
        overlaps += (
            build_incidence_matrix(chunk, *coordinates[0])
            @ build_incidence_matrix(chunk, *coordinates[1]).T
        ).astype(np.int32)
    return overlaps
