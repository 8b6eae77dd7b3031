"""Near-duplicate texts by circulant MinHash.

A text is its set of distinct word shingles.  One permutation scatters the
shingles over a circle, and a second one, turned by one step for each
coordinate, gives all coordinates of the signature.  Texts that agree on a band
of coordinates are compared: first by signature, then by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.grouping import components, group_links
from roadpulse.llm.tables import read_table, stored

#: Places on the circle, as a power of two.
CIRCLE_BITS = 22
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted 64-bit fingerprints of the distinct runs of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words has one shingle of them all; one without, none.
    """
    own = text.encode().lower().split() if text else []
    if not own:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, own), np.uint64, len(own))
    width = min(words, len(own))
    total = np.full(len(own) - width + 1, width, np.uint64)
    for i in range(width):
        total = (total ^ hashes[i:i + len(total)]) * _MIX
        total ^= total >> np.uint64(32)
    return np.unique(total)


@lru_cache(maxsize=1)
def _circle(coordinates: int) -> np.ndarray:
    """The second permutation's values round the circle; row i has those that place i meets in all turns."""
    values = np.random.default_rng(20).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest value that the shingles meet, for every turn of the circle."""
    circle = _circle(coordinates)
    places = (shingles * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - CIRCLE_BITS)
    least = np.full(coordinates, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(places), 512):
        np.minimum(least, circle[places[i:i + 512]].min(axis=0), out=least)
    return least


def alike(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets of one list have at least the given Jaccard similarity (in hundredths, exactly)."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    row, column = np.repeat(np.arange(n), sizes)[shared], np.unique(column[shared], return_inverse=True)[1]
    common, order = np.zeros((n, n)), np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 8192
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        own = slice(*np.searchsorted(column, [first, first + width]))
        table = np.zeros((n, width), np.float32)
        table[row[own], column[own] - first] = 1
        common += table @ table.T
    union = sizes[:, None] + sizes - common
    return 100 * common >= round(100 * similarity) * union


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5, bands: int = 48, band_rows: int = 7,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns one row for each document row: ``id``, ``text_hash``,
    ``n_shingles`` and ``component``, the smallest id that links lead to, its
    own included.  Texts with equal sets always belong together; NULL texts and
    texts without words stay alone.  NULL ids take part, and a component has a
    NULL id only if all its ids are NULL.  An empty table gives no rows.

    With the default bands a pair at similarity 0.8 is missed once in 80,000
    cases, one at 0.85 once in 100 million.
    """
    coordinates, checked = bands * band_rows, 160
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = _MIX ** np.arange(1, band_rows + 1, dtype=np.uint64)
        salt = np.arange(bands, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        for batch in batches:
            nodes, sizes, keys, signs = [], [], [], []
            for text in batch["text"].to_pylist():
                own = shingle_set(text, words)
                sizes.append(len(own))
                nodes.append(np.int64(np.uint64(xxhash.xxh64_intdigest(own.tobytes())).view(np.int64)))
                least = signature(own, coordinates)
                key = (least.reshape(bands, band_rows) * turn).sum(axis=1, dtype=np.uint64) + salt
                keys.append(((key ^ (key >> np.uint64(29))) * _MIX).view(np.int64))
                signs.append(least[:checked].astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(signs, pa.binary())],
                ["id", "text_hash", "n_shingles", "node", "keys", "signs"])

    sketches = stored(rows.mapInArrow(sketch, "id long, text_hash long, n_shingles long, node long, "
                                              "keys array<long>, signs binary"), "sketches")
    # One row for each distinct set; from here on copies cost nothing.
    copies = sketches.filter("n_shingles > 0")
    nodes = stored(copies.dropDuplicates(["node"]), "distinct-sets")
    keys = nodes.select("node", F.explode("keys").alias("key"))
    crowded = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    near = stored(keys.join(crowded, "key"), "buckets").join(nodes.select("node", "signs"), "node")
    least_same = similarity - 5 * (0.25 / checked) ** 0.5

    def by_signature(members: list[dict]) -> np.ndarray:
        signs = np.frombuffer(b"".join(m["signs"] for m in members), np.uint8).reshape(len(members), -1)
        same = np.stack([(signs == s).mean(axis=1) for s in signs])
        return same >= least_same

    def by_set(members: list[dict]) -> np.ndarray:
        return alike([np.frombuffer(m["shingles"], np.uint64) for m in members], similarity)

    groups = components(group_links(near, "key", ["signs"], by_signature))
    groups = stored(groups.union(groups.select("component", "component").distinct()), "candidate-groups")
    wanted = nodes.select("node", "text_hash", "n_shingles").join(groups, "node")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingle_set(t, words).tobytes() for t in batch["text"].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["node"], batch["component"], batch["n_shingles"], sets],
                                             ["node", "component", "n_shingles", "shingles"])

    sets = stored(rows.select("text_hash", "text").join(wanted, "text_hash").dropDuplicates(["node"])
                  .select("node", "component", "n_shingles", "text")
                  .mapInArrow(to_sets, "node long, component long, n_shingles long, shingles binary"), "shingle-sets")
    joined = components(group_links(sets, "component", ["shingles"], by_set, size="n_shingles"))

    whole = copies.select("id", "node").join(joined, "node", "left").select(
        "id", "node", F.coalesce("component", "node").alias("root"))
    first = whole.groupBy("root").agg(F.min("id").alias("component"))
    labels = whole.select("node", "root").distinct().join(first, "root")
    return (sketches.select("id", "text_hash", "n_shingles", "node").join(labels, "node", "left")
            .select("id", "text_hash", "n_shingles", "root",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component")))


def without_near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest id.

    Texts without words are no duplicates of each other; of rows that repeat
    both id and text, one stays.  The columns stay as they are.
    """
    found = near_duplicates(docs, similarity, id_col=id_col, text_col=text_col)
    grouped = (found.filter("root is not null").groupBy("root").agg(F.min(F.struct("id", "text_hash")).alias("first"))
               .select("first.*"))
    kept = grouped.union(found.filter("root is null").select("id", "text_hash")).select(
        F.xxhash64("id", "text_hash").alias("row")).distinct()
    row = F.xxhash64(F.col(id_col).cast("long"), F.xxhash64(text_col))
    return (docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc")).join(kept, "row")
            .dropDuplicates(["row"]).select("doc.*"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85% of their five-word shingles."""
    found = near_duplicates(read_table(spark, tables, "documents"), similarity=0.85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))
