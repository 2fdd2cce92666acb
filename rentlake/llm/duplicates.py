"""Group duplicate rows by computing connected components over the links between distinct content keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.llm.staging import StagedTable


def dedup_priority(id_col: str) -> Column:
    """Return a sort key that orders rows by id, nulls last, and then by content ``key``."""
    return F.struct(
        F.isnull(id_col).alias("has_no_id"),
        F.col(id_col).cast("long").alias("id"),
        "key",
    )


def find_component_roots(links: DataFrame) -> StagedTable:
    """Map each non-root ``key`` to its ``root``, the smallest key in its connected component.

    ``links`` is an edge list of (``key``, ``other``). Each edge is directed from the larger key to the smaller, its
    parent. Every iteration repoints the edge at that parent's smallest parent (pointer jumping), halving path lengths.
    A key keeps only the edge to its smallest parent and transfers its other edges to that parent. The edge count never
    grows, and iteration stops once every component is a star. Nothing is grouped by parent, so high-degree nodes do not
    cause skew.
    """
    directed = links.filter("key != other").selectExpr(
        "greatest(key, other) AS key", "least(key, other) AS parent"
    )
    edges = StagedTable(directed.distinct())
    while True:
        roots = StagedTable(
            edges.rows.groupBy("key").agg(F.min("parent").alias("root"))
        )
        with_root = roots.join_to(edges.rows, ["key"], "inner", ["parent"])
        ancestors = roots.join_to(
            with_root,
            ["parent"],
            "left",
            ["key"],
            ["key AS parent", "root AS grandparent"],
        )
        if (
            roots.count == edges.count
            and ancestors.filter("grandparent IS NOT NULL").count() == 0
        ):
            return roots
        endpoints = "IF(parent = root, key, root), coalesce(grandparent, parent)"
        next_edges = ancestors.selectExpr(
            f"greatest({endpoints}) AS key", f"least({endpoints}) AS parent"
        )
        edges = StagedTable(next_edges.filter("key != parent").distinct())


def find_group_representatives(contents: DataFrame, links: DataFrame) -> DataFrame:
    """Map each linked ``key`` in ``contents`` to ``group_senior``, the minimum ``senior`` in its component."""
    roots = find_component_roots(links).rows
    components = roots.union(roots.select("root", "root")).distinct()
    members = StagedTable(contents.select("key", "senior").join(components, "key")).rows
    representatives = StagedTable(
        members.groupBy("root").agg(F.min("senior").alias("group_senior"))
    )
    return representatives.join_to(members, ["root"], "inner", ["key"]).select(
        "key", "group_senior"
    )
