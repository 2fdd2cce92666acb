"""Connected components of an undirected graph."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.operators.joins import (
    MIN_HOT_ROWS,
    hot_keys,
    salted_join,
    reset_partitioning,
)
from rentlake.operators.lineage import materialize


def links_by_shared_value(node_values: DataFrame) -> DataFrame:
    """Build edges (``node``, ``other``) between nodes sharing a value, from materialized (``node``, ``value``) rows.

    Each node is linked only to the minimum node for its value, so n nodes produce n - 1 edges rather than all pairs.
    """
    node_bounds = node_values.groupBy("value").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    shared = reset_partitioning(node_bounds.filter("other < last").drop("last"))
    return (
        salted_join(node_values, shared, ["value"], "inner", ["node"])
        .filter("node != other")
        .select("node", "other")
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Label each node with its connected ``component`` and add the per-component ``aggregates``.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Each phase gives the nodes new random
    priorities and merges those with the same minimum node within two hops. A star of any size contracts in one phase
    and a path shrinks to about a third, so the number of phases is logarithmic. Converged components skip later phases.
    """
    labels = _label_linked_nodes(edges, phase=0)
    labelled = (
        nodes.withColumn("component", F.lit(None))
        if labels is None
        else nodes.join(labels, "node", "left")
    )
    members = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    components = reset_partitioning(members.groupBy("component").agg(*aggregates))
    return salted_join(members, components, ["component"], "left", ["node"])


def _label_linked_nodes(edges: DataFrame, phase: int) -> DataFrame | None:
    """Return the ``component`` of each ``node`` that has an edge, or ``None`` if there are no edges."""
    canonical_edges = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    edges = materialize(canonical_edges.filter("node != other").distinct())
    edge_count = edges.count()
    if edge_count == 0:
        return None

    symmetric_edges = edges.union(edges.select("other", "node"))
    may_be_skewed = edge_count > MIN_HOT_ROWS
    hot_hashes = hot_keys(symmetric_edges, ["node"]) if may_be_skewed else []
    join_on_node = partial(
        salted_join, on=["node"], how="inner", spread_by=["other"], hot=hot_hashes
    )
    labels = materialize(_min_within_two_hops(symmetric_edges, phase, join_on_node))
    partly_contracted = (
        join_on_node(edges, labels)
        .selectExpr("other AS node", "component AS other")
        .distinct()
    )
    contracted = join_on_node(partly_contracted, labels).selectExpr(
        "component AS node", "other"
    )

    next_labels = _label_linked_nodes(contracted, phase + 1)
    if next_labels is None:
        return labels
    label_mapping = next_labels.toDF("component", "merged")
    relabelled = salted_join(
        labels,
        label_mapping,
        ["component"],
        "left",
        ["node"],
        hot=None if may_be_skewed else [],
    )
    return relabelled.selectExpr("node", "coalesce(merged, component) AS component")


def _min_within_two_hops(
    symmetric_edges: DataFrame,
    phase: int,
    join_on_node: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    def sort_key(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(phase), name).alias("position"), F.col(name).alias("node")
        )

    one_hop = symmetric_edges.groupBy("node").agg(
        F.min(F.least(sort_key("node"), sort_key("other"))).alias("first")
    )
    two_hop = join_on_node(symmetric_edges, reset_partitioning(one_hop)).groupBy(
        F.col("other").alias("node")
    )
    return two_hop.agg(F.min("first").node.alias("component"))
