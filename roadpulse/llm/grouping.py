"""Comparing the members of large groups, and joining linked ones.

``cells`` deals a group to blocks, so that a task gets two blocks of bounded
size at a time, and no pair is ever a row.  Inside a cell ``forest`` keeps just
enough links to hold its members together.  ``components`` joins those.
``group_links`` finds such links without comparing all blocks of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored


def cells(members: DataFrame, group: str, payload: list[str], block: int = 256, size: str | None = None,
          block_size: int = 1 << 21) -> DataFrame:
    """Gather the members of each group with two or more, two blocks at a time.

    ``members``: ``node`` (long), the ``group`` column and the payload columns.
    A block holds about ``block`` members, and members with a sum of about
    ``block_size`` in the ``size`` column.  Returns ``members`` (an array of
    node, second and payload) for each pair of blocks, where ``second`` tells
    the second block from the first; a block also meets itself, and then
    ``second`` is false throughout.
    """
    met = _met(_dealt(members, group, size, block, block_size), group, payload, F.col("parts"))
    return met.filter(F.size("members") > 1).select("members")


def _parts(n: Column, total: Column, block: int, block_size: int) -> Column:
    return F.greatest(F.ceil(n / block), F.ceil(total / block_size), F.lit(1)).cast("int")


def _own(parts: Column) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(7)), parts).cast("int")


def _dealt(members: DataFrame, group: str, size: str | None, block: int, block_size: int) -> DataFrame:
    """Members of groups with two or more, with the number of blocks (``parts``) and their ``own`` one."""
    total = F.sum(size) if size else F.lit(0)
    sizes = (members.groupBy(group).agg(F.count("*").alias("n"), total.alias("total")).filter("n > 1")
             .select(group, _parts(F.col("n"), F.col("total"), block, block_size).alias("parts")))
    return members.join(sizes, group).withColumn("own", _own(F.col("parts")))


def _met(dealt: DataFrame, group: str, payload: list[str], others: Column) -> DataFrame:
    """Gather each pair of blocks that meet; a member's block meets those numbered below ``others``."""
    met = dealt.select("*", F.explode(F.sequence(F.lit(0), others - 1)).alias("other"))
    row = F.struct("node", (F.col("own") > F.col("other")).alias("second"), *payload)
    return (met.groupBy(group, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .agg(F.collect_list(row).alias("members"), F.first("parts").alias("parts")))


def group_links(members: DataFrame, group: str, payload: list[str], links: Callable[[list[dict]], np.ndarray],
                block: int = 256, size: str | None = None, block_size: int = 1 << 21) -> DataFrame:
    """Edges ``a``-``b`` that hold together what ``links`` connects inside the groups.

    ``links`` gives the link matrix of a list of members, and judges a pair
    alike in any list; the other arguments are those of ``cells``, with a
    ``group`` of type long.  First each block of a group meets the group's
    first block.  Members that this ties to the largest component of the first
    block need no comparison with each other.  All others then meet the whole
    group, so no link between components is lost.  A group of near copies thus
    costs work in proportion to its size.
    """
    kept = [*payload, *([size] if size else [])]
    types = "".join(f", {c} {members.schema[c].dataType.simpleString()}" for c in kept)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, froms, tos, apart, large = [], [], [], [], []
            for key, high, parts, cell in zip(*(batch[c] for c in ("key", "high", "parts", "members"))):
                rows = sorted(cell.as_py(), key=lambda m: m["node"])
                nodes, second = np.array([m["node"] for m in rows]), np.array([m["second"] for m in rows])
                linked = links(rows)
                edges, own = forest(nodes, linked), np.zeros(0, int)
                if parts.as_py() > 1:  # every member is told of once, where its block meets the first one
                    own = np.flatnonzero(second | (high.as_py() == 0))
                    apart += [None] * len(edges) + (~_tied(linked, ~second))[own].tolist()
                else:
                    apart += [None] * len(edges)
                keys += [None] * len(edges) + [key.as_py()] * len(own)
                froms += edges[:, 0].tolist() + nodes[own].tolist()
                tos += edges[:, 1].tolist() + [None] * len(own)
                large += [{}] * len(edges) + [rows[i] for i in own]
            fields = batch["members"].type.value_type
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(froms, pa.int64()), pa.array(tos, pa.int64()),
                 pa.array(apart, pa.bool_()), *(pa.array([m.get(c) for m in large], fields.field(c).type) for c in kept)],
                ["key", "node", "to", "apart", *kept])

    def compared(met: DataFrame) -> DataFrame:
        return (met.select("key", "high", "parts", "members")
                .mapInArrow(compare, f"key long, node long, to long, apart boolean{types}"))

    dealt = _dealt(members.select(F.col(group).alias("key"), "node", *kept), "key", size, block, block_size)
    found = stored(compared(_met(dealt, "key", kept, F.when(F.col("own") == 0, F.col("parts")).otherwise(1))),
                   "first-links")
    edges = found.filter("to is not null").select(F.col("node").alias("a"), F.col("to").alias("b"))
    loose = found.filter("apart").select("key").distinct()
    if loose.isEmpty():
        return edges
    split = found.filter("to is null").join(loose, "key")
    own_size, outer = F.col(size) if size else F.lit(0), F.col("apart")
    sizes = split.groupBy("key").agg(
        _parts(F.count_if(outer), F.sum(F.when(outer, own_size).otherwise(0)), block, block_size).alias("outer"),
        _parts(F.count_if(~outer), F.sum(F.when(outer, 0).otherwise(own_size)), block, block_size).alias("inner"))
    again = (split.join(sizes, "key").withColumn("parts", F.lit(1))
             .withColumn("own", F.when(outer, _own(F.col("outer"))).otherwise(F.col("outer") + _own(F.col("inner")))))
    rest = _met(again, "key", kept, F.col("outer") + F.when(outer, F.col("inner")).otherwise(0))
    return edges.union(compared(rest).select("node", "to"))


def _reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix, the first row that links lead to."""
    linked, label = linked | np.eye(len(linked), dtype=bool), np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(linked)).min(axis=1, initial=len(linked))
        least = np.minimum(least, least[least])
        if (least == label).all():
            return label
        label = least


def _tied(linked: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which rows links tie to the largest component of the ``first`` ones."""
    if not first.any():
        return np.zeros(len(linked), bool)
    own = _reached(linked[np.ix_(first, first)])
    main = np.flatnonzero(first)[np.bincount(own).argmax()]
    label = _reached(linked)
    return label == label[main]


def forest(nodes: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Edges (node, smaller node) that hold together what a link matrix connects."""
    order = np.argsort(nodes, kind="stable")
    label, nodes = _reached(linked[np.ix_(order, order)]), nodes[order]
    apart = nodes[label] != nodes
    return np.stack([nodes[apart], nodes[label[apart]]], axis=1)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``a``-``b`` edges: each node but the smallest, with the smallest.

    Every round first ties each node's larger neighbours to its smallest one,
    then its smaller neighbours; trees flatten to stars in a few rounds.
    Rounds are written to the checkpoint folder.
    """
    def both_ways(e: DataFrame) -> DataFrame:
        return e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def measure(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    seen = measure(now)
    while seen[0]:
        near = both_ways(now)
        least = near.groupBy("a").agg(F.min("b").alias("least"))
        large = (near.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        large = stored(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct())
        now = stored(small, "edges")
        found = measure(now)
        if found == seen:
            break
        seen = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
