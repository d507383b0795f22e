"""Connected components of a link table, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b); root is the smallest node it reaches.

    Each round hooks every root to its smallest neighbour, follows the hooks to their ends and maps the
    links that are left to the new roots, so the number of roots shrinks at least by half.
    """
    left = stage(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = stage(left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("root", F.col("node")), "nodes")
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        hooks = both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to"))
        hooks = _followed(stage(hooks, "hooks"))
        nodes = stage(
            nodes.join(hooks, nodes.root == hooks.a, "left").select("node", F.coalesce("to", "root").alias("root")), "nodes"
        )
        ends = hooks.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        left = stage(
            left.join(hooks, "a").join(ends, "b").where("to <> to_b")
            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b")).distinct(),
            "links",
        )
    return nodes


def _followed(hooks: DataFrame) -> DataFrame:
    """(a, to) with ``to`` moved to the end of its chain; every jump doubles the distance."""
    while True:
        next_ = hooks.select(F.col("a").alias("to"), F.col("to").alias("further"))
        moved = stage(hooks.join(next_, "to").select("a", F.col("further").alias("to"), (F.col("further") != F.col("to")).alias("moved")), "hooks")
        hooks = moved.select("a", "to")
        if moved.where("moved").isEmpty():
            return hooks
