"""Near-duplicate embeddings by p-stable hashing.

For unit vectors, cosine fixes the Euclidean distance.  Each hash table rounds
several Gaussian projections of a vector to steps of fixed width, so near
vectors often share a bucket and distant ones hardly ever.  Vectors of one
bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.grouping import cells, components, forest
from roadpulse.llm.tables import read_table, stored


def embedding_links(vectors: DataFrame, cosine: float = 0.95, hash_tables: int = 64, projections: int = 20,
                    width: float = 2.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    Returns one row for each input row: id, ``n_links`` (other rows linked
    directly) and ``component`` (the smallest id that links lead to, its own
    included).  Vectors that are NULL, empty, zero, or hold NULL or non-finite
    values link with nothing, and vectors of different lengths never link.
    Equal vectors are compared once and counted as often as they occur.

    With the defaults a pair at cosine 0.95 shares no bucket once in 90 cases,
    one at 0.98 once in 100,000; pairs that other links join are found anyway.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    sound = "size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('inf')) " \
            "and exists(vector, x -> x <> 0)"
    rows = stored(rows.select("id", F.expr(f"if({sound}, xxhash64(vector), null)").alias("node"), "vector"), "vectors")
    distinct = stored(rows.filter("node is not null").groupBy("node").agg(F.count("*").alias("copies"),
                                                                           F.first("vector").alias("vector")), "distinct")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, tuple] = {}
        mix = np.random.default_rng(8).integers(1, 1 << 62, projections, np.int64) | 1
        for batch in batches:
            for node, vector in zip(batch["node"].to_pylist(), batch["vector"]):
                unit = unit_vectors([vector.values.to_numpy()])[0]
                if len(unit) not in drawn:
                    rng = np.random.default_rng(len(unit))
                    drawn[len(unit)] = (rng.standard_normal((hash_tables * projections, len(unit))),
                                        rng.uniform(0, width, hash_tables * projections))
                lines, shifts = drawn[len(unit)]
                steps = np.floor((lines @ unit + shifts) / width).astype(np.int64).reshape(hash_tables, projections)
                keys = (steps * mix).sum(axis=1) * 1_000_003 + np.arange(hash_tables) * 7_368_787 + len(unit)
                yield pa.RecordBatch.from_arrays([pa.array([node] * hash_tables, pa.int64()), pa.array(keys)],
                                                 ["node", "key"])

    keys = stored(distinct.select("node", "vector").mapInArrow(hashed, "node long, key long"), "buckets")
    crowded = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    near = cells(keys.join(crowded, "key").join(distinct, "node"), "key", ["vector"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                nodes, _, linked = link_matrix(members.values, cosine)
                edges = forest(nodes, linked)
                yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])

    joined = components(near.mapInArrow(compare, "a long, b long"))
    joined = stored(joined.union(joined.select("component", "component").distinct()), "components")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch["members"]:
                nodes, second, linked = link_matrix(members.values, cosine)
                if second.any():  # inside each of the two blocks, links are counted where it meets itself
                    linked &= second[:, None] != second
                np.fill_diagonal(linked, False)
                copies = members.values.field("copies").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(linked @ copies)], ["node", "links"])

    links = (cells(joined.join(distinct, "node"), "component", ["copies", "vector"])
             .mapInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links")))
    known = (distinct.select("node", "copies").join(links, "node", "left").join(joined, "node", "left")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("root")))
    placed = rows.select("id", "node").join(known, "node", "left")
    first = placed.filter("root is not null").groupBy("root").agg(F.min("id").alias("component"))
    return placed.join(first, "root", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component")).alias("component"))


def unit_vectors(vectors: list[np.ndarray]) -> np.ndarray:
    """The vectors scaled to length 1; first by their largest part, so that no square overflows."""
    table = np.array(vectors, float)
    table /= np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)


def link_matrix(members: pa.StructArray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, their blocks, and which pairs reach the given cosine."""
    unit = unit_vectors([v.values.to_numpy() for v in members.field("vector")])
    return (members.field("node").to_numpy(), members.field("second").to_numpy(zero_copy_only=False),
            unit @ unit.T >= cosine)


def linked_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    found = embedding_links(read_table(spark, tables, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))
