"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def _two_rows(first: tuple, second: tuple, names: tuple) -> F.Column:
    """Both pairs as rows, without reading the table once for each."""
    rows = [F.struct(*[F.col(c).alias(n) for c, n in zip(row, names)]) for row in (first, second)]
    return F.explode(F.array(*rows)).alias("row")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Every edge leads from its larger node to its smaller one.  Once each node
    knows a single smaller node, or none, those are the components.  Until then
    two steps alternate: every node sends its larger neighbours to the smallest
    node it knows, then itself and its smaller neighbours.  Each step keeps at
    most one edge per edge, so a node with very many neighbours costs no more
    than they do, and the number of rounds grows with the logarithm of the
    graph's size.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        known = pairs.select(_two_rows(("a", "b"), ("b", "b"), ("node", "component"))).groupBy("row.node").agg(
            F.min("row.component").alias("component"), F.max("row.component").alias("_other")
        ).checkpoint()
        if known.where("component <> _other").isEmpty():
            return known.select("node", "component")
        large = pairs.join(known, pairs["b"] == known["node"]).select("a", F.col("component").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(_two_rows(("a", "m"), ("b", "m"), ("a", "b"))).select("row.*")
        pairs = small.where("a <> b").distinct().checkpoint()
