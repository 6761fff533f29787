"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from farelake.runtime.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its component.

    `links` has two integer columns. In each iteration, every node takes its smallest neighbour as
    its parent, relinks its other smaller neighbours to that parent, and then points to its
    grandparent (pointer jumping). The edge count never grows, and path lengths halve. Adjacency
    lists are never collected, and both sides of each join are materialized so that Spark can split
    the skewed partitions caused by high-degree parents.
    """
    pairs = links.select(greatest(*links.columns), least(*links.columns)).toDF(
        "node", "other"
    )
    edges = materialize(pairs.filter("node != other"), "edges")
    while True:
        min_max_aggs = F.min("other").alias("root"), F.max("other").alias("top")
        parents = materialize(edges.groupBy("node").agg(*min_max_aggs), "parents")
        grandparents = parents.select(
            col("node").alias("root"), col("root").alias("grandparent")
        )
        ancestors = parents.join(grandparents, "root", "left")
        if ancestors.filter("root != top OR grandparent IS NOT NULL").isEmpty():
            return parents.drop("top")
        shortcut_edges = ancestors.select(
            "node", coalesce("grandparent", "root").alias("other")
        )
        relinked_edges = (
            edges.join(parents, "node").filter("other != root").select("other", "root")
        )
        edges = materialize(shortcut_edges.union(relinked_edges).distinct(), "edges")
