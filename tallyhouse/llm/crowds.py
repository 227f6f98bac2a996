"""Split crowds: large groups of texts that overlap but are not near duplicates, such as pages from one template.

A crowd fills the buckets of many leaders, so its quadratic comparison is repeated for each of them. Groups that share
members are therefore merged into one *family*, whose texts are regrouped by prefix filtering (Xiao, Wang, Lin and Yu,
2008): with each text's shingles sorted by ascending frequency, two similar texts share a shingle early enough that
their suffixes can still meet the threshold. The variable parts of a template are rare and sort first, so only texts
that vary in the same way are still compared. No similar pair is lost.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    least,
    row_number,
)

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import broadcast_if_small, join_lookup
from tallyhouse.session import materialize_and_coalesce, store

# A group with more unmatched texts (``is_stray``) than this is a crowd. In other groups, each text is compared with at
# most this many unmatched texts.
CROWD_STRAYS = 64

SHINGLE_KEY = ["family", "shingle"]


def split_crowds(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    meets_threshold_sql: Callable[[str, str], str],
    build_details: Callable[[DataFrame], DataFrame],
    block_texts: int,
) -> DataFrame:
    """Regroup families where that sends fewer rows to tiles of ``block_texts``, leaving other rows unchanged.

    Each row is a ``node`` in a leader's ``group``, with its ``label`` and ``is_stray`` flag. Similar nodes with
    different labels that share an input group also share an output group, with one of them flagged ``is_stray``.
    ``shingle_sets`` holds each node's distinct shingles in ``bag``. ``meets_threshold_sql`` builds the SQL similarity
    predicate from an intersection size and a union size. ``build_details`` recomputes the remaining columns for each
    regrouped ``node``, which it receives with its ``family``.
    """
    sizes = candidates.groupBy("group").agg(
        count("*").alias("n_texts"), count_if("is_stray").alias("n_strays")
    )
    large_groups = broadcast_if_small(sizes.filter(f"n_strays > {CROWD_STRAYS}"))
    group_members = join_lookup(
        candidates.select("group", "node", "label", "is_stray"),
        large_groups,
        ["group"],
        how="left_semi",
    )
    # If the unmatched texts fit in one block, each text needs only one tile, which is cheaper than ranking shingles.
    unmatched = group_members.filter("is_stray")
    exceeds_block = (count_distinct("node") > block_texts).alias("is_large")
    if not unmatched.agg(exceeds_block).first()[0]:
        return candidates
    large_groups = broadcast_if_small(_with_family(large_groups, group_members))
    large_families = (
        join_lookup(unmatched, large_groups, ["group"], how="inner")
        .groupBy("family")
        .agg(exceeds_block)
        .filter("is_large")
    )
    large_groups = broadcast_if_small(
        join_lookup(large_groups, large_families, ["family"], how="left_semi")
    )
    members = _get_family_members(
        join_lookup(group_members, large_groups, ["group"], how="inner")
    )
    prefixes = _get_prefix_shingles(members, shingle_sets, meets_threshold_sql)
    prefix_groups = _deduplicate_groups(prefixes)

    cost_before, cost_after = (
        _estimate_tile_rows(groups, block_texts)
        for groups in (large_groups, prefix_groups)
    )
    costs = cost_before.toDF("family", "before").join(
        cost_after.toDF("family", "after"), "family", "left"
    )
    families_to_split = broadcast_if_small(
        costs.filter("coalesce(after, 0) < before").select("family")
    )
    unchanged = join_lookup(
        candidates,
        large_groups.join(families_to_split, "family"),
        ["group"],
        how="left_anti",
    )
    assignments = join_lookup(
        prefixes,
        prefix_groups.join(families_to_split, "family"),
        SHINGLE_KEY,
        how="inner",
    ).selectExpr(
        "group",
        "node",
        "label",
        "IF(n_strays = n_openers, is_opener, is_outsider) AS is_stray",
    )
    regrouped = assignments.join(
        build_details(
            join_lookup(
                members.select("family", "node"),
                families_to_split,
                ["family"],
                how="left_semi",
            )
        ),
        "node",
    )
    return unchanged.unionByName(store(regrouped.select(candidates.columns)))


def _estimate_tile_rows(groups: DataFrame, block_texts: int) -> DataFrame:
    """Estimate the tile rows per family. Each text is paired with every block of unmatched texts in its group."""
    return groups.groupBy("family").agg(
        expr(f"sum(n_texts * (1 + n_strays / {block_texts}))")
    )


def _with_family(groups: DataFrame, group_members: DataFrame) -> DataFrame:
    """Add ``family``, the connected component of groups that share nodes, identified by one of its leaders."""
    min_groups = group_members.groupBy("node").agg(F.min("group").alias("target"))
    families = connected_components(
        group_members.join(min_groups, "node").selectExpr("group AS source", "target")
    )
    with_family = join_lookup(groups, families.toDF("group", "family"), ["group"])
    return with_family.withColumn("family", coalesce("family", "group"))


def _get_family_members(group_members: DataFrame) -> DataFrame:
    """Return one row per node, with ``is_outsider`` set unless its label is the most frequent in its family."""
    members = group_members.select("family", "node", "label").distinct()
    mode_expr = expr("max(struct(count, label)).label AS main")
    main_labels = (
        members.groupBy("family", "label").count().groupBy("family").agg(mode_expr)
    )
    with_main_label = join_lookup(members, main_labels, ["family"], how="inner")
    return broadcast_if_small(
        with_main_label.selectExpr(
            "family", "node", "label", "label != main AS is_outsider"
        )
    )


def _get_prefix_shingles(
    members: DataFrame,
    shingle_sets: DataFrame,
    meets_threshold_sql: Callable[[str, str], str],
) -> DataFrame:
    """Return each node's prefix: the shingles that could be the first it shares with a similar node.

    The overlap of two texts is bounded by either one's suffix length (``rest``) from that shingle on. The smaller text
    must therefore have ``is_opener`` set: its suffix is long enough to match a text of its own size. The other text's
    suffix must be long enough to match the smallest such text.
    """
    shingles = shingle_sets.join(members, "node").selectExpr(
        "family", "node", "size(bag) AS size", "explode(bag) AS shingle"
    )
    shared_shingles = broadcast_if_small(
        shingles.groupBy(SHINGLE_KEY).count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    ranked = join_lookup(
        shingles, shared_shingles, SHINGLE_KEY, how="inner"
    ).withColumn("rest", row_number().over(frequency_window))
    prefixes = ranked.filter(meets_threshold_sql("rest", "size")).withColumn(
        "is_opener", expr(meets_threshold_sql("rest", "2 * size - rest"))
    )
    prefixes = store(prefixes.drop("count"))
    min_sizes = (
        prefixes.filter("is_opener")
        .groupBy(SHINGLE_KEY)
        .agg(F.min("size").alias("least"))
    )
    candidates = join_lookup(
        prefixes,
        min_sizes,
        SHINGLE_KEY,
        how="left_semi",
        also=meets_threshold_sql("rest", "least + size - rest"),
    )
    return store(candidates.join(members.drop("family"), "node"))


def _deduplicate_groups(prefixes: DataFrame) -> DataFrame:
    """Keep one shingle for each distinct set of nodes that has multiple labels.

    Every relevant pair includes both an ``is_opener`` node and an ``is_outsider`` node, so the smaller of those two
    sets can be flagged ``is_stray``.
    """
    groups = prefixes.groupBy(SHINGLE_KEY).agg(
        expr("bit_xor(xxhash64(node, is_opener)) AS group"),
        count("*").alias("n_texts"),
        count_if("is_opener").alias("n_openers"),
        least(count_if("is_opener"), count_if("is_outsider")).alias("n_strays"),
        expr("min(label) < max(label) AS is_mixed"),
    )
    return materialize_and_coalesce(groups.filter("is_mixed").dropDuplicates(["group"]))
