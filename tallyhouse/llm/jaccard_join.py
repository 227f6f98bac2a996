"""Exact Jaccard similarity self-join on word n-grams, using signature trees.

A single tree over the whole corpus would prune nothing, because the bitmaps near its root are saturated. Instead, the
corpus is split into candidate groups, each with its own trees, without losing any matches:

1. Identical texts are deduplicated into one node. Its shingles are hashed into more buckets than the number of shingles
   it can differ from a match by, so similar nodes have at least one identical bucket. Nodes that share a bucket are
   grouped under their minimum node ID.
2. Each group is hash-partitioned into blocks of bounded size. A task builds a block's signature tree, self-joins it,
   and returns a spanning forest. Multi-block groups are partitioned twice to connect near-duplicates across blocks.
3. If such a group still has multiple components, members with too little overlap with the union of the others are
   pruned. If the outliers (members outside the group's largest component) exceed one block, they are regrouped by
   their rarest shingles, which never separates a similar pair.
4. The trees of the remaining outliers are joined against the trees of all blocks in their group.

This takes linear time for near-duplicate clusters and for texts that share a template or passage. The full list of
pairs is never materialized.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
)

from tallyhouse.llm.crowds import split_crowds
from tallyhouse.llm.forest import EDGES_SCHEMA, UnionFind
from tallyhouse.llm.shingles import count_shingles
from tallyhouse.llm.signature_tree import find_similar_pairs
from tallyhouse.llm.texts import (
    as_lists,
    as_struct,
    mix64,
    apply_text_udf,
    repeat_with_ordinals,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.session import materialize_and_coalesce, store

DIGEST_EXPR = "unhex(md5(coalesce(text, ''))) AS digest"
DOCUMENT_KEY = ["doc_id", "digest"]
# When sizing blocks, a long text counts as one extra text per this many shingles.
SHINGLES_PER_TEXT = 512


@dataclass(frozen=True)
class Similarity:
    """Texts match if their ``shingle_words``-word shingle sets have a Jaccard index of at least ``threshold``."""

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and self.shingle_words >= 1):
            raise ValueError(
                "threshold must lie between 0.5 and 1, and shingle_words be at least 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    def suffices(self, intersection: str, union: str) -> str:
        """Build the SQL predicate for the threshold from SQL expressions for the intersection and union sizes."""
        return f"{self.ratio.denominator}L * ({intersection}) >= {self.ratio.numerator}L * ({union})"

    def sets(self, texts: pa.Array) -> pa.Array:
        shingles, _, sizes = count_shingles(texts, self.shingle_words, pc.ascii_lower)
        return as_lists(shingles.view(np.int64), sizes)

    def part_keys(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles`` and blocking ``keys``. Any two similar texts share at least one key.

        Two sets are compared in the larger one's size class, a power of two that determines the bucket count. If a set
        differs from any match by at most d shingles, at most d buckets differ. Under any common bucket ordering, the
        first identical bucket is therefore among the first d + 1. The largest buckets come first because they are the
        least likely to match by chance.
        """
        shingles, _, sizes = count_shingles(texts, self.shingle_words, pc.ascii_lower)
        numerator, denominator = self.ratio.as_integer_ratio()
        max_diffs = sizes * (denominator - numerator) // numerator
        base_class, max_class = (
            np.frexp(size)[1].astype(np.int64) for size in (sizes, sizes + max_diffs)
        )
        rows, keys = [], []
        for size_class, in_class in (
            (base_class, sizes > 0),
            (max_class, max_class > base_class),
        ):
            n_buckets = (
                (5 << size_class) * (denominator - numerator) // (4 * numerator) + 1
            ) * in_class
            bucket_rows, ordinals = repeat_with_ordinals(n_buckets)
            bucket_hashes = mix64(
                (ordinals << 8 | size_class[bucket_rows]).view(np.uint64)
            )
            class_shingles = shingles[np.repeat(in_class, sizes)]
            bucket_ids = (class_shingles >> np.uint64(1)).view(np.int64) % np.repeat(
                n_buckets, sizes * in_class
            )
            bucket_ids += np.repeat(np.cumsum(n_buckets) - n_buckets, sizes * in_class)
            np.add.at(bucket_hashes, bucket_ids, class_shingles)
            order = np.lexsort(
                [
                    bucket_hashes,
                    -np.bincount(bucket_ids, minlength=len(bucket_rows)),
                    bucket_rows,
                ]
            )
            selected = order[ordinals <= max_diffs[bucket_rows]]
            rows.append(bucket_rows[selected])
            keys.append(bucket_hashes[selected].view(np.int64))
        rows = np.concatenate(rows)
        keys = np.concatenate(keys)
        keys_by_row = as_lists(
            keys[np.argsort(rows, kind="stable")],
            np.bincount(rows, minlength=len(texts)),
        )
        return as_struct(n_shingles=sizes, keys=keys_by_row)

    def link(self, tile: pa.Table) -> pa.Table:
        """Return spanning forest edges between the labels of similar texts, within one ``block`` or across two."""
        sides = [
            tile.filter(pc.equal(tile["block"], block))
            for block in tile["block"].unique()
        ]
        left_rows, right_rows = find_similar_pairs(
            [side["shingles"].combine_chunks() for side in sides], self.ratio
        )
        forest = UnionFind(np.concatenate([side["label"].to_numpy() for side in sides]))
        forest.link(left_rows, right_rows + len(tile) - len(sides[-1]))
        return forest.edges()


def find_similarity_components(
    docs: DataFrame, similarity: Similarity = Similarity(), block_texts: int = 768
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum connected ID) and ``component_size`` per row.

    Texts are tokenized on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit hash. A text
    shorter than one shingle counts as a single shingle. Null or blank texts have no shingles and match nothing, not
    even their duplicates. The threshold is inclusive. Duplicate rows are preserved, and ``component_id`` is null only
    if every ID in the component is null. Long texts are tokenized in chunks but compared in full.
    """
    blocking_keys = apply_text_udf(
        similarity.part_keys, "n_shingles bigint, keys array<bigint>", "text"
    ).alias("keyed")
    rows = docs.select("doc_id", expr(DIGEST_EXPR), blocking_keys).select(
        *DOCUMENT_KEY, "keyed.*"
    )
    rows = store(rows.withColumn("row", monotonically_increasing_id()))
    by_digest = rows.filter("n_shingles > 0").groupBy("digest")

    members = materialize_and_coalesce(
        _build_candidate_groups(
            by_digest.agg(F.min("row").alias("node"), first("keys").alias("keys"))
        )
    )
    candidates = rows.selectExpr("row AS node", *DOCUMENT_KEY, "n_shingles").join(
        members, "node", "left_semi"
    )
    candidates = broadcast_if_small(candidates)
    texts = join_lookup(
        docs.selectExpr("doc_id", DIGEST_EXPR, "text"),
        candidates,
        DOCUMENT_KEY,
        how="inner",
        nulls_match=True,
    )
    shingles = apply_text_udf(similarity.sets, "array<bigint>", "text").alias(
        "shingles"
    )
    sets = store(texts.dropDuplicates(["node"]).select("node", shingles))
    weights = candidates.selectExpr(
        "node", "n_shingles", f"(1 + n_shingles DIV {SHINGLES_PER_TEXT}) AS load"
    )
    components = _find_components(
        join_lookup(members, weights, ["node"], how="inner"),
        sets,
        similarity,
        block_texts,
    )

    text_counts = by_digest.agg(
        F.min("row").alias("node"),
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
    )
    matched = join_lookup(text_counts, components, ["node"]).filter(
        "copies > 1 OR component IS NOT NULL"
    )
    matched = materialize_and_coalesce(
        matched.withColumn("component", coalesce("component", "node"))
    )
    component_stats = matched.groupBy("component").agg(
        F.min("doc_id").alias("lowest"), F.sum("copies").alias("size")
    )
    return join_lookup(
        rows,
        join_lookup(
            matched.select("digest", "component"), component_stats, ["component"]
        ),
        ["digest"],
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(lowest, doc_id) AS component_id",
        "coalesce(size, 1) AS component_size",
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return distinct (``group``, ``node``) pairs for shared keys, where ``group`` is the key's minimum node ID."""
    node_keys = nodes.selectExpr("node", "explode(keys) AS key")
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("group"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        join_lookup(node_keys, shared_keys, ["key"], how="inner")
        .select("group", "node")
        .distinct()
    )


def _find_components(
    members: DataFrame, sets: DataFrame, similarity: Similarity, block_texts: int
) -> DataFrame:
    """Return ``node`` and ``component`` for every node with at least one match."""
    block_counts = members.groupBy("group").agg(
        ceil(F.sum("load") / block_texts).alias("n_blocks")
    )
    members = materialize_and_coalesce(
        join_lookup(members, block_counts, ["group"], how="inner")
    )
    blocks_expr = "transform(sequence(0, INT(n_blocks > 1)), deal -> deal * n_blocks + pmod(xxhash64(node, deal), n_blocks))"
    blocks = members.join(sets, "node").selectExpr(
        "group", f"explode({blocks_expr}) AS block", "node AS label", "shingles"
    )
    components = materialize_and_coalesce(
        _find_tile_components(blocks, ["group", "block"], similarity)
    )

    labelled = join_lookup(members.filter("n_blocks > 1"), components, ["node"])
    unresolved = _filter_unresolved_groups(
        materialize_and_coalesce(
            labelled.withColumn("label", coalesce("component", "node"))
        )
    )
    if unresolved.isEmpty():
        return components
    candidates = _filter_unresolved_groups(
        _filter_by_overlap_bound(unresolved, sets, similarity)
    )
    tiles = _tiles(
        _regrouped(candidates, sets, similarity, block_texts), sets, block_texts
    )
    merged = materialize_and_coalesce(
        _find_tile_components(tiles, ["group", "low", "high"], similarity)
    )
    component_mapping = join_lookup(
        components, merged.toDF("component", "final"), ["component"]
    )
    relabelled = component_mapping.selectExpr(
        "node", "coalesce(final, component) AS component"
    )
    return relabelled.unionByName(merged.join(components, "node", "left_anti"))


def _find_tile_components(
    tiles: DataFrame, group_cols: list[str], similarity: Similarity
) -> DataFrame:
    return connected_components(
        tiles.groupBy(group_cols).applyInArrow(
            lambda tile: similarity.link(tile), EDGES_SCHEMA
        )
    )


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep groups with multiple labels. ``is_stray`` flags members that lack their group's most frequent label."""
    members = members.select("group", "node", "label", "n_shingles", "load")
    group_stats = (
        members.groupBy("group", "label")
        .agg(count("*").alias("count"), F.min("n_shingles").alias("size"))
        .groupBy("group")
        .agg(
            expr("max(struct(count, label)).label AS main"),
            F.min("size").alias("least"),
            count("*").alias("n"),
        )
    )
    unresolved = join_lookup(
        members, broadcast_if_small(group_stats.filter("n > 1")), ["group"], how="inner"
    )
    return unresolved.withColumn("is_stray", expr("label != main"))


def _filter_by_overlap_bound(
    members: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep members whose overlap with the rest of their group could meet the threshold, given its smallest set."""
    exclusive_counts = (
        members.join(sets, "node")
        .selectExpr("group", "node", "explode(shingles) AS shingle")
        .groupBy("group", "shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("group", "node")
        .agg(count("*").alias("own"))
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    can_match = f"own IS NULL OR {denominator} * (n_shingles - own) >= {numerator} * greatest(n_shingles, least + own)"
    return materialize_and_coalesce(
        members.join(exclusive_counts, ["group", "node"], "left").filter(can_match)
    )


def _regrouped(
    members: DataFrame, sets: DataFrame, similarity: Similarity, block_texts: int
) -> DataFrame:
    """Split oversized groups. Overlap pruning cannot separate templated texts when every variation recurs."""
    weights = members.select("node", "load").distinct()
    return split_crowds(
        members.select("group", "node", "label", "is_stray", "load"),
        sets.withColumnRenamed("shingles", "bag"),
        similarity.suffices,
        lambda regrouped: regrouped.join(weights, "node"),
        block_texts,
    )


def _tiles(members: DataFrame, sets: DataFrame, block_texts: int) -> DataFrame:
    """Replicate members per tile (block pair). Outlier blocks come first and pair with every block in their group."""
    block_counts = members.groupBy("group").agg(
        expr(f"ceil(sum(IF(is_stray, load, 0)) / {block_texts}) AS strays"),
        expr(f"ceil(sum(IF(is_stray, 0, load)) / {block_texts}) AS others"),
    )
    block_expr = "IF(is_stray, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), others))"
    return (
        join_lookup(members, broadcast_if_small(block_counts), ["group"], how="inner")
        .join(sets, "node")
        .withColumn("block", expr(block_expr))
        .withColumn(
            "partner",
            expr("explode(sequence(0, strays - 1 + IF(is_stray, others, 0)))"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("group", "low", "high", "block", "label", "shingles")
    )
