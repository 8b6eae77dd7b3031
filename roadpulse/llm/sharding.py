"""Shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table, stored


#: The most totals that the driver reads at a time.
MOST_TOTALS = 65536


def furthest_cuts(ends: np.ndarray, single: np.ndarray, shards: int, capacity: int, inside: bool) -> list[int]:
    """Where shards end if one after the other is filled up to ``capacity``.

    ``ends`` holds 0 and the running total after each part; ``single`` tells
    which parts are one group.  A cut falls at the end of a part or, with
    ``inside``, also at any byte of a part with several groups.
    """
    at, found = 0, []
    for _ in range(shards):
        reach = at + capacity
        part = int(np.searchsorted(ends, reach, "right")) - 1
        at = reach if inside and part < len(single) and not single[part] else int(ends[part])
        found.append(at)
    return found


def smallest_capacity(ends: np.ndarray, single: np.ndarray, shards: int, low: int, inside: bool) -> int:
    """The smallest capacity from ``low`` on with which the shards hold everything."""
    high = max(low, int(ends[-1]))
    while low < high:
        middle = (low + high) // 2
        if furthest_cuts(ends, single, shards, middle, inside)[-1] >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def even_cuts(ends: np.ndarray, shards: int, capacity: int, known: list[int], steps: int = 1024) -> list[int]:
    """Where to cut so that shards of at most ``capacity`` are as equal as possible, by the sum of their squares.

    ``known`` are cuts that keep to the capacity.  Besides them, cuts fall
    around large parts and at about ``steps`` even distances in the rest.
    """
    total, sizes = int(ends[-1]), np.diff(ends)
    large = sizes * steps > total
    rest = np.concatenate([[0], np.where(large, 0, sizes).cumsum()])
    even = np.searchsorted(rest, np.linspace(0, rest[-1], steps + 1).astype(np.int64))
    at = np.unique(np.concatenate([[0, total], known, ends[even], ends[:-1][large], ends[1:][large]]))

    length = at[:, None] - at[None, :]
    cost = np.where((length >= 0) & (length <= capacity), (length / total) ** 2, np.inf)
    best, before = cost[:, 0], []
    for _ in range(shards - 1):
        sums = cost + best
        before.append(sums.argmin(axis=1))
        best = sums.min(axis=1)
    last, found = len(at) - 1, [total]
    for previous in reversed(before):
        last = previous[last]
        found.append(int(at[last]))
    return found[::-1]


def shard_boundaries(groups: DataFrame, shards: int, digits: int) -> list[str]:
    """Keys between the shards, for ordered atomic groups.

    ``groups``: ``key`` (unique hexadecimal digests) and ``bytes``.  The driver
    reads one total for each part, that is, for the groups whose keys share
    their first ``digits``.  Cuts at the ends of parts bound the smallest
    capacity from above, cuts anywhere in them from below.  Until both agree,
    the first parts in which a cut can fall are split by more digits.
    """
    def totals(part: Column) -> pd.DataFrame:
        return (groups.withColumn("part", part).filter("part is not null").groupBy("part")
                .agg(F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"), F.count("*").alias("groups"))
                .toPandas())

    parts = totals(F.substring("key", 1, digits)).sort_values("part", ignore_index=True)
    if parts.empty:
        return []
    low = max(int(parts["largest"].max()), -(-int(parts["bytes"].sum()) // shards))
    while True:
        ends = np.concatenate([[0], parts["bytes"].to_numpy(np.int64).cumsum()])
        single = parts["groups"].to_numpy() == 1
        low = smallest_capacity(ends, single, shards, low, inside=True)
        high = smallest_capacity(ends, single, shards, low, inside=False)
        if low == high:
            break
        split = np.zeros(len(parts), bool)
        for first, last in zip(furthest_cuts(ends, single, shards, low, inside=False),
                               furthest_cuts(ends, single, shards, high, inside=True)):
            split |= ~single & (ends[1:] > first) & (ends[:-1] < last)
        split &= split.cumsum() <= MOST_TOTALS // 256
        # Two more digits make up to 256 parts of one; few groups are read one by one.
        more = 32 if parts["groups"][split].sum() <= MOST_TOTALS else 2
        names = parts["part"][split]
        finer = totals(F.coalesce(*[
            F.when(F.substring("key", 1, n).isin(same.tolist()), F.substring("key", 1, n + more))
            for n, same in names.groupby(names.str.len())]))
        parts = pd.concat([parts[~split], finer]).sort_values("part", ignore_index=True)

    # "g" comes after every digit, so a part's name with it follows all keys of the part.
    after = ["", *(parts["part"] + "g")]
    cuts = even_cuts(ends, shards, low, furthest_cuts(ends, single, shards, low, inside=False))
    return [after[np.searchsorted(ends, cut)] for cut in cuts[:-1]]


def balanced_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    block_digits: int = 3, cells: int = 256) -> DataFrame:
    """Deal documents to shards so that the largest shard is as small as it can be, and the others are nearly equal.

    Returns id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and
    ``slot`` (gapless from 0 in each shard).  Equal texts form one group that
    no cut splits; groups are ordered by digest, and each shard is a contiguous
    run of them.  A NULL text counts as empty.  NULL and repeated ids keep
    their rows.  An empty table gives no rows.

    ``block_digits`` sets by how many digits of the digest groups are totalled
    at first (16 to that power totals); where a cut can fall, they are split
    further.  ``cells`` is the number of parts in which each shard's slots are
    counted.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.md5(text).alias("key")), "sizes")
    groups = stored(rows.groupBy("key").agg(F.sum("size").alias("bytes")), "text-groups")
    between = shard_boundaries(groups, shards, block_digits)
    shard = sum((F.when(F.col("key") > k, 1).otherwise(0) for k in between), F.lit(0))

    # Repeated rows are counted first, so that no cell holds more than distinct rows.
    dealt = (rows.groupBy("id", "size", "text_crc32", "key").agg(F.count("*").alias("copies"))
             .select("*", shard.cast("int").alias("shard"),
                     F.pmod(F.xxhash64("id", "key"), F.lit(cells)).alias("cell")))
    before = (dealt.groupBy("shard", "cell").agg(F.sum("copies").alias("copies"))
              .select("shard", "cell", (F.sum("copies").over(Window.partitionBy("shard").orderBy("cell"))
                                        - F.col("copies")).alias("before")))
    in_cell = Window.partitionBy("shard", "cell").orderBy("id", "key", "size", "text_crc32")
    placed = (dealt.withColumn("after", F.sum("copies").over(in_cell)).join(before, ["shard", "cell"])
              .withColumn("last", F.col("before") + F.col("after") - 1))
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                         F.explode(F.sequence(F.col("last") - F.col("copies") + 1, F.col("last"))).alias("slot"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    dealt = balanced_shards(read_table(spark, tables, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
