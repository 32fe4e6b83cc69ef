"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Adjacency lists are never collected: every step is an aggregation or a join, so a high-degree
node is distributed across tasks. Each iteration is materialized to a scratch table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, least, lit, struct, when

from quayside.operators.lookup import lookup
from quayside.storage.scratch import materialize, materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` of a two-column edge list with the smallest node in its ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), until every component is a star around its smallest node.
    """
    node = col("node")
    neighbour = col("neighbour")
    min_node = col("lowest")
    edges = edges.toDF("node", "neighbour")
    while True:
        symmetric_edges = _explode_pairs(
            edges.filter(node != neighbour),
            ("node", "neighbour"),
            ("neighbour", "node"),
        )
        is_non_star_edge = (min_node < node) & (neighbour != min_node)
        adjacency, has_non_star_edges = materialize_and_measure(
            _with_min_neighbor(symmetric_edges.distinct()),
            "components",
            bool_or(is_non_star_edge),
        )
        if not has_non_star_edges:
            return adjacency.select("node", min_node.alias("component")).distinct()
        large_stars = _explode_pairs(
            adjacency.filter(neighbour > node), ("neighbour", "lowest")
        )
        edges = _explode_pairs(
            _with_min_neighbor(large_stars), ("node", "lowest"), ("neighbour", "lowest")
        )


def resolve_roots(nodes: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Resolve each node's root by following ``parent_col``. Expects one row per non-null key.

    ``outcome`` is root, leads_to_root, dangling (the path reaches an unknown key) or cycle. For the
    first two, the result includes the ``root`` and the number of ``hops`` to it.

    Uses pointer jumping: each iteration replaces a node's target with its target's target, doubling
    the distance covered. Once an iteration resolves no new nodes, all remaining paths lead into cycles.
    """
    nodes = materialize(nodes.select(key_col, parent_col), "pointers")
    outcome = col("outcome")
    continue_condition = bool_or(outcome == "open") & bool_or(
        col("has_advanced") & (outcome != "open")
    )
    paths, should_continue = materialize_and_measure(
        _init_paths(nodes, key_col, parent_col), "paths", continue_condition
    )
    while should_continue:
        paths, should_continue = materialize_and_measure(
            _apply_pointer_jumping(paths, key_col), "paths", continue_condition
        )
    reaches_root = outcome == "leads_to_root"
    resolved = paths.select(
        key_col,
        when(reaches_root, col("target")).alias("root"),
        when(reaches_root, col("hops")).alias("hops"),
        when(outcome == "open", "cycle").otherwise(outcome).alias("outcome"),
    )
    roots = nodes.filter(col(parent_col).isNull()).select(key_col)
    return resolved.unionByName(
        roots.withColumns(
            {"root": col(key_col), "hops": lit(0), "outcome": lit("root")}
        )
    )


def _init_paths(nodes: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    has_parent = col(parent_col).isNotNull()
    edges = nodes.filter(has_parent).withColumnRenamed(parent_col, "target")
    target_outcomes = nodes.select(
        key_col, when(has_parent, "open").otherwise("leads_to_root").alias("outcome")
    )
    paths = lookup(edges, target_outcomes, "target", key_col, skewed_like=edges).fillna(
        {"outcome": "dangling"}
    )
    return paths.withColumns({"hops": lit(1).cast("bigint"), "has_advanced": lit(True)})


def _apply_pointer_jumping(paths: DataFrame, key_col: str) -> DataFrame:
    is_open = col("outcome") == "open"
    target_paths = paths.select(
        key_col, struct("target", "hops", "outcome").alias("onward")
    )
    extended_paths = lookup(
        paths.filter(is_open), target_paths, "target", key_col, skewed_like=paths
    ).select(
        key_col,
        "onward.target",
        "onward.outcome",
        (col("hops") + col("onward.hops")).alias("hops"),
        "has_advanced",
    )
    return extended_paths.unionByName(
        paths.filter(~is_open).withColumn("has_advanced", lit(False))
    )


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    min_nodes = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("lowest")
    )
    return lookup(edges, min_nodes, "node")


def _explode_pairs(df: DataFrame, *column_pairs: tuple[str, str]) -> DataFrame:
    edge_structs = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in column_pairs
    ]
    return df.select(inline(array(*edge_structs)))
