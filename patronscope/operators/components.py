"""Connected components of a link table, computed by joins alone.

Each round lets every node point to its smallest neighbour, follows these
pointers to their ends, and replaces the nodes of the remaining links by the
ends. Rounds repeat until no link is left, so long chains and large stars take
a number of rounds that grows with the logarithm of their size. Every step is
written to the shared folder: no lineage piles up, and a lost executor costs
the current step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronscope.session import scratch_path
from patronscope.sources.tables import write_table


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, scratch_path(df.sparkSession, name))


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct links between different nodes, smaller node first."""
    return pairs.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _follow(tree: DataFrame) -> DataFrame:
    """Replace each node's parent by the end of its chain of parents."""
    while True:
        above = tree.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        tree = _stored(tree.join(above, "parent").select("node", F.col("top").alias("parent"), (F.col("top") != F.col("parent")).alias("moved")), "parents")
        if tree.where("moved").isEmpty():
            return tree.select("node", "parent")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of links ``(a, b)``: one row ``(node, component)`` per linked node.

    ``component`` is one of the component's nodes. Links may repeat, run in
    either direction or join a node to itself; links with a null end are
    ignored.
    """
    left = _stored(_links(links.select("a", "b")), "links")
    found = None
    while found is None or not left.isEmpty():
        both = left.union(left.select("b", "a"))
        tree = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        tree = _follow(_stored(tree.select("node", F.least("node", "parent").alias("parent")), "parents"))
        if found is None:
            found = tree.select("node", F.col("parent").alias("component"))
        else:
            step = tree.select(F.col("node").alias("component"), "parent")
            found = _stored(found.join(step, "component", "left").select("node", F.coalesce("parent", "component").alias("component")), "components")
        ends = tree.select(F.col("node").alias("a"), F.col("parent").alias("end_a"))
        left = left.join(ends, "a").join(ends.select(F.col("a").alias("b"), F.col("end_a").alias("end_b")), "b")
        left = _stored(_links(left.select(F.col("end_a").alias("a"), F.col("end_b").alias("b"))), "links")
    return found
