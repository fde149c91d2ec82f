"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from coppice.llm.frames import skew_safe_join
from coppice.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges in columns ``a`` and ``b``.

    Nodes may be of any orderable type, and roots get no row of their own. Each edge is directed to its smaller
    endpoint. Every iteration hooks a node's other parents onto its smallest parent, then applies pointer jumping, so
    long paths converge quickly. Each iteration is checkpointed, and the edges of high-degree nodes only go through
    aggregations or salted joins.
    """
    node = col("node")
    parent = col("parent")
    root = col("root")
    pointers = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    ).filter(node != parent)
    while True:
        pointers = checkpoint(pointers.distinct())
        endpoints = pointers.unionByName(
            pointers.select(parent.alias("node")), allowMissingColumns=True
        )
        min_parents = endpoints.groupBy("node").agg(
            F.min(parent).alias("root"), count("*").alias("degree")
        )
        min_parents = checkpoint(min_parents.filter(root.isNotNull()))
        roots = min_parents.drop("degree")
        if min_parents.filter(col("degree") > 1).isEmpty():
            return roots
        hooked = skew_safe_join(pointers, roots, "node")
        hooked = hooked.select(
            when(parent == root, node).otherwise(parent).alias("node"),
            root.alias("parent"),
        )
        with_grandparents = skew_safe_join(
            hooked, roots.withColumnRenamed("node", "parent"), "parent", "left"
        )
        pointers = with_grandparents.select(
            node, coalesce(root, parent).alias("parent")
        )
