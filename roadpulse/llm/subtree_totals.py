"""Sums over all subtrees of a tree, by parallel tree contraction.

A pass first compresses: every node with a single child is taken out, and what
its chain adds goes to the node above.  Then it rakes: all leaves hand their
sums to their parents and go.  Each pass at least halves the tree, however deep
or lopsided it is.  At the end the chains are opened again, last ones first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """The sum of ``values`` over each node and all below it.

    ``tree``: ``node`` (unique), ``parent`` (NULL for a root) and the whole
    numbers to sum.  Several roots are fine.
    """
    tree, leaves, chains = tree.select("node", "parent", *values), [], []
    while True:
        children = (tree.filter("parent is not null").groupBy("parent")
                    .agg(F.count("*").alias("children"), F.max("node").alias("next"))
                    .withColumnRenamed("parent", "node"))
        tree = stored(tree.join(children, "node", "left").fillna(0, "children"), "tree")
        if tree.isEmpty():
            break
        chain = _to_chain_ends(tree.filter("children = 1").select("node", "parent", "next", *values), values)
        tops = chain.join(chain.select(F.col("node").alias("parent")), "parent", "left_anti")
        above = tops.select(F.col("next").alias("node"), F.col("parent").alias("above"), F.lit(True).alias("moved"))
        kept = stored(tree.filter("children <> 1").join(above, "node", "left").select(
            "node", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")).alias("parent"), "children",
            *values), "tree")
        leaf = kept.filter("children = 0")
        leaves.append(leaf.select("node", *values))
        chains.append(chain.select("node", "next", *values))
        handed = (tops.select("parent", *values).union(leaf.select("parent", *values)).groupBy("parent")
                  .agg(*[F.sum(v).alias(f"{v}_below") for v in values]).withColumnRenamed("parent", "node"))
        tree = (kept.filter("children > 1").join(handed, "node", "left").select("node", "parent", *[
            (F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values]))

    known = tree.select("node", *values)
    for leaf, chain in zip(reversed(leaves), reversed(chains)):
        known = known.union(leaf)
        ends = known.select(F.col("node").alias("next"), *[F.col(v).alias(f"{v}_below") for v in values])
        known = known.union(stored(chain.join(ends, "next").select("node", *[
            (F.col(v) + F.col(f"{v}_below")).alias(v) for v in values]), "opened"))
    return known


def _to_chain_ends(chain: DataFrame, values: list[str]) -> DataFrame:
    """Point each node of a chain at the first node after the chain, with the sum on the way.

    Every round doubles the distance that a pointer spans.
    """
    while True:
        further = chain.select(F.col("node").alias("next"), F.col("next").alias("beyond"),
                               *[F.col(v).alias(f"{v}_more") for v in values])
        chain = stored(chain.join(further, "next", "left").select(
            "node", "parent", F.coalesce("beyond", "next").alias("next"), F.col("beyond").isNotNull().alias("moved"),
            *[(F.col(v) + F.coalesce(f"{v}_more", F.lit(0))).alias(v) for v in values]), "chains")
        if chain.filter("moved").isEmpty():
            return chain
