"""Compute topological levels of a dependency graph stored as an edge table.

Repeatedly removing nodes with no pending dependencies takes one pass per level. Instead, every node picks one
dependency as its parent, forming a forest whose depths pointer jumping finds in a logarithmic number of passes. Nodes
then switch to a deeper dependency until none has one (policy iteration; Howard, 1960). Depths only increase, so this
converges to the longest paths, or to a cycle where no longest path exists. No table is larger than the edge table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.updates import upsert_by_key
from tallyhouse.session import coalesce_by_row_count, store

# Sentinel level for nodes that are on a cycle or depend on one. It sorts after all other levels.
CYCLE_LEVEL = 2**62


def compute_dependency_levels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a dependency (``needed``) with its ``level``, the length of its longest chain.

    Nodes without dependencies have level 0 and are omitted. Duplicate edges are allowed, a self-loop counts as a cycle,
    and edges with a null endpoint are ignored. ``edges`` is read more than once.
    """
    edges = edges.select("node", "needed").filter(
        "node IS NOT NULL AND needed IS NOT NULL"
    )
    parents = edges.groupBy("node").agg(F.max("needed").alias("needed"))
    while True:
        parents = store(parents)
        levels = _compute_chain_depths(parents)
        candidate_edges = join_lookup(
            edges, levels.toDF("needed", "below"), ["needed"], how="inner"
        )
        deeper_edges = join_lookup(
            candidate_edges,
            levels.filter(f"level < {CYCLE_LEVEL}"),
            ["node"],
            how="left_semi",
            also="level <= below",
        )
        if deeper_edges.isEmpty():
            return levels
        parent_updates = deeper_edges.groupBy("node").agg(
            expr("max(struct(below, needed)).needed AS needed")
        )
        parents = upsert_by_key(parents, parent_updates, ["node"])


def _compute_chain_depths(parents: DataFrame) -> DataFrame:
    """Compute each node's ``level`` by pointer jumping, given one parent per node.

    A node points to the ancestor ``level`` steps away, and each pass doubles that distance until it points past a root.
    Every pass resolves at least one node while any can be resolved, so if a pass makes no progress, the remaining
    nodes lead into a cycle.
    """
    pointers = parents.selectExpr("node", "needed", "1L AS level")
    n_nodes = n_unresolved = pointers.count()
    while n_unresolved:
        pointers = coalesce_by_row_count(pointers, n_nodes)
        next_hops = join_lookup(
            pointers.filter("needed IS NOT NULL"),
            pointers.toDF("needed", "next", "further"),
            ["needed"],
        )
        updated_pointers = next_hops.selectExpr(
            "node", "next AS needed", "level + coalesce(further, 0) AS level"
        )
        pointers = store(
            pointers.filter("needed IS NULL").unionByName(updated_pointers)
        )
        n_before = n_unresolved
        n_unresolved = pointers.filter("needed IS NOT NULL").count()
        if n_unresolved == n_before:
            break
    return pointers.selectExpr(
        "node", f"IF(needed IS NULL, level, {CYCLE_LEVEL}) AS level"
    )
