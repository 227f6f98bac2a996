"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tallyhouse.operators.joins import is_broadcastable, join_lookup
from tallyhouse.session import materialize, coalesce_by_row_count, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another node by a ``source``/``target`` edge.

    A component is identified by one of its nodes. Each iteration maps every node to the node with the lowest hash
    among itself and its neighbours. This shrinks any graph by a constant fraction, so even a long chain takes a
    logarithmic number of iterations, and no task ever holds a whole component.
    """
    mappings, join_hints = [], []
    # Write to files so that Spark has actual size statistics. A checkpoint would propagate the size estimate, whose
    # digit count triples with each iteration's joins until the driver runs out of memory.
    edges = store(_normalize_edges(edges))
    while n_edges := edges.count():
        edges = coalesce_by_row_count(edges, n_edges)
        mappings.append(
            materialize(
                coalesce_by_row_count(
                    _choose_merge_targets(edges, seed=len(mappings)), 2 * n_edges
                )
            )
        )
        join_hints.append(
            broadcast if is_broadcastable(mappings[-1]) else lambda df: df
        )
        for endpoint in ("source", "target"):
            mapping_df = join_hints[-1](mappings[-1].toDF(endpoint, "component"))
            edges = (
                join_lookup(edges, mapping_df, [endpoint], how="inner")
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        edges = store(coalesce_by_row_count(_normalize_edges(edges), n_edges))

    # Compose the mappings in reverse order, so that the large early ones are each joined only once.
    components_df = next_mapping_df = edges.toDF("node", "component").limit(0)
    for mapping_df, apply_hint in zip(reversed(mappings), reversed(join_hints)):
        joined_df = join_lookup(
            mapping_df, next_mapping_df.toDF("component", "final"), ["component"]
        )
        components_df = joined_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
        next_mapping_df = apply_hint(components_df)
    return components_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected_df = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return undirected_df.filter("source != target").distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node_sql = (
        f"IF(xxhash64(source, {seed}) < xxhash64(target, {seed}), source, target)"
    )
    candidates_df = edges.selectExpr(
        "explode(array(source, target)) AS node", f"{min_hash_node_sql} AS choice"
    )
    return candidates_df.groupBy("node").agg(
        expr(f"min_by(choice, xxhash64(choice, {seed})) AS component")
    )
