"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is written to shared storage, which truncates the lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packhouse.operators.joins import skew_join, lookup_small, union_all
from packhouse.session import spool

# Each iteration doubles the distance covered, so only a cycle can exceed this limit.
_MAX_DOUBLINGS = 48


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve a forest of (node, parent) rows to (node, root, steps). Root nodes are omitted.

    Uses pointer jumping: each iteration replaces a node's ancestor pointer with that ancestor's own pointer.
    """
    ancestors = parents.selectExpr(
        "node", "parent AS root", "1L AS steps", "false AS arrived"
    )
    for _ in range(_MAX_DOUBLINGS):
        next_hops = ancestors.selectExpr(
            "node AS root", "struct(root, steps, arrived) AS onward"
        )
        updated_ancestors = skew_join(
            ancestors.filter("NOT arrived"), next_hops, "root"
        ).selectExpr(
            "node",
            "coalesce(onward.root, root) AS root",
            "steps + coalesce(onward.steps, 0) AS steps",
            "coalesce(onward.arrived, true) AS arrived",
        )
        ancestors = spool(ancestors.filter("arrived").unionByName(updated_ancestors))
        if ancestors.filter("NOT arrived").isEmpty():
            return ancestors.drop("arrived")
    raise ValueError("The parent links contain a cycle.")


def connected_components(edges: DataFrame) -> DataFrame:
    """For undirected (a, b) edges, return (node, root), where root is the smallest node in the component.

    Root nodes are omitted. Each iteration links every node to its smallest neighbour, if smaller than itself, and
    contracts the resulting trees to single nodes. This at least halves the node count every two iterations. A
    high-degree node's neighbours are only aggregated with ``min``, never collected.
    """
    root_mappings = []
    while True:
        canonical_edges = edges.filter("a != b").select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges = spool(canonical_edges.distinct())
        if edges.isEmpty():
            break
        roots = find_roots(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        ).drop("steps")
        root_mappings.append(roots)
        for endpoint in ("a", "b"):
            edges_with_root = lookup_small(
                edges, roots.withColumnRenamed("node", endpoint), endpoint
            )
            edges = edges_with_root.withColumn(
                endpoint, F.coalesce("root", endpoint)
            ).drop("root")
    if len(root_mappings) > 1:
        return find_roots(
            union_all(root_mappings).selectExpr("node", "root AS parent")
        ).drop("steps")
    return root_mappings[0] if root_mappings else edges.toDF("node", "root")


def group_by_shared_attribute(attributes: DataFrame) -> DataFrame:
    """Transitively group (node, trait) rows by shared attribute. The output matches ``connected_components``.

    Each node is linked only to the smallest node with its attribute, producing a star graph instead of all pairs.
    """
    attributes = spool(attributes.distinct())
    min_nodes = (
        attributes.groupBy("trait")
        .agg(F.min("node").alias("b"), F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    return connected_components(
        skew_join(attributes, min_nodes, "trait", how="inner").selectExpr(
            "node AS a", "b"
        )
    )
