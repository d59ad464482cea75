"""Connected components of a graph given as an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.skew import salted_join
from wardline.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node id in its component.

    `edges` has two columns of node ids. In each iteration, a node takes its minimum neighbour as
    parent and shortcuts to its grandparent, and its other edges move to their endpoints' parents
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The
    edge count never grows, and a chain of n nodes converges in about log n iterations. Each
    iteration is materialized.
    """
    current_edges = materialize(
        _canonicalize_edges(edges.toDF("a", "b").withColumn("moved", F.lit(True))),
        "links",
    )
    while not current_edges.where("moved").isEmpty():
        current_edges = materialize(
            _canonicalize_edges(contract_edges(current_edges)), "links"
        )
    return current_edges.drop("moved")


def contract_edges(edges: DataFrame) -> DataFrame:
    """Run one contraction iteration and return each edge's new endpoints, `a` and `b`.

    `edges` is materialized and points from `node` to a lower `root`. All edges of a component
    converge on its root, and a high-degree node may be the higher endpoint of just as many, so
    the join on each endpoint is salted by the other.
    """
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    with_node_parent = salted_join(
        edges, parents, ["node"], "inner", spread_by=["root"]
    )
    with_both_parents = salted_join(
        with_node_parent,
        parents.toDF("root", "root_parent"),
        ["root"],
        spread_by=["node"],
        counted_in=edges,
    )
    return with_both_parents.selectExpr(
        "IF(root = parent, node, parent) AS a",
        "coalesce(root_parent, root) AS b",
        "root <> parent OR root_parent IS NOT NULL AS moved",
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the higher to the lower node id, and deduplicate."""
    return (
        edges.where("a <> b")
        .groupBy(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .agg(F.max("moved").alias("moved"))
    )
