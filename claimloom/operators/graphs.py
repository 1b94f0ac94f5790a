"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    struct,
    when,
)

from claimloom.operators.sizing import is_small
from claimloom.operators.skew import detect_hot_keys, salted_join
from claimloom.sources.storage import materialize, materialize_with_metrics


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge list with the minimum node ID in its `component`.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Neither step grows the edge count or collects adjacency lists.
    """
    src, dst = edge_list.columns
    is_small_graph = is_small(edge_list)
    edges = materialize(
        edge_list.select(
            greatest(src, dst).alias("node"), least(src, dst).alias("other")
        )
        .filter(col("node") != col("other"))
        .distinct()
    )
    while True:
        neighbours = edges.union(edges.select("other", "node"))
        is_lower = col("other") < col("node")
        # Converged when every node has only higher neighbours, or a single neighbour that is lower.
        summary, metrics = materialize_with_metrics(
            neighbours.groupBy("node").agg(
                least("node", F.min("other")).alias("component"),
                (bool_or(is_lower) & (F.min("other") != F.max("other"))).alias(
                    "unsettled"
                ),
            ),
            unsettled=count_if("unsettled"),
        )
        components = summary.drop("unsettled")
        if not metrics["unsettled"]:
            return components

        higher_neighbours = neighbours.filter(~is_lower)
        large_star = _join_on_node(
            higher_neighbours, components, is_small_graph
        ).select(col("other").alias("node"), col("component").alias("other"))
        components = large_star.groupBy("node").agg(F.min("other").alias("component"))
        small_star = _join_on_node(large_star, components, is_small_graph).select(
            explode(array("node", "other")).alias("end"), "component"
        )
        edges = materialize(
            small_star.filter(col("end") != col("component"))
            .toDF("node", "other")
            .distinct()
        )


def find_roots(
    nodes: DataFrame, group_keys: Sequence[str], node_col: str, parent_col: str
) -> DataFrame:
    """Add each node's `root` ancestor and its `depth` below that root.

    `nodes` must be unique on `group_keys` and `node_col` and contain a row for every parent. Roots
    have a null parent. Both new columns are null for nodes whose ancestry contains a cycle.

    Uses pointer jumping: each iteration replaces a node's pointer with its ancestor's, doubling
    the distance covered. Once an iteration resolves no new nodes, the rest all lead to cycles.
    """
    is_small_graph = is_small(nodes)
    is_root = isnull(parent_col)
    state = nodes.withColumns(
        {
            "root": coalesce(parent_col, node_col),
            "depth": (~is_root).cast("long"),
            "_arrived": is_root,
        }
    )
    join_keys = [*group_keys, "root"]
    prev_unresolved_count = None
    while True:
        state, metrics = materialize_with_metrics(
            state, underway=count_if(~col("_arrived"))
        )
        if metrics["underway"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["underway"]
        unresolved = state.filter(~col("_arrived"))
        ancestors = state.select(
            *group_keys,
            col(node_col).alias("root"),
            struct("root", "depth", "_arrived").alias("_next"),
        )
        updated = salted_join(
            unresolved,
            ancestors,
            join_keys,
            None if is_small_graph else detect_hot_keys(unresolved, join_keys),
        )
        updated = updated.withColumns(
            {
                "root": col("_next.root"),
                "depth": col("depth") + col("_next.depth"),
                "_arrived": col("_next._arrived"),
            }
        )
        state = state.filter("_arrived").unionByName(updated.drop("_next"))
    return state.select(
        *nodes.columns,
        when(col("_arrived"), col("root")).alias("root"),
        when(col("_arrived"), col("depth").cast("int")).alias("depth"),
    )


def _join_on_node(
    edges: DataFrame, node_attrs: DataFrame, is_small_graph: bool
) -> DataFrame:
    return salted_join(
        edges,
        node_attrs,
        ["node"],
        None if is_small_graph else detect_hot_keys(edges, ["node"]),
    )
