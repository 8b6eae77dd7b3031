"""Passages that an earlier text already has.

A passage is a window of consecutive words.  Texts are dealt to blocks, and
blocks exchange fingerprints in two rounds.  The first one finds phrases that
recur: of each window, only its least phrase counts, which equal windows share.
The second one compares the windows around recurring phrases, and tells each
block which of its own occur earlier elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table, stored_by

_MIX = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = np.iinfo(np.int64).min


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of every run of ``length`` values, from runs of half the length."""
    if length == 1:
        return hashes
    half = _runs(hashes, length // 2)
    n = max(0, len(hashes) - length + 1)
    both = (half[:n] * _MIX) ^ half[length // 2:length // 2 + n]
    if length % 2:
        both = (both * _MIX) ^ hashes[length - 1:]
    both = both * np.uint64(0xC2B2AE3D27D4EB4F)
    return both ^ (both >> np.uint64(31))


class Block:
    """The words of some texts and the fingerprints of their windows."""

    def __init__(self, texts: list[str | None], window: int):
        self.texts = [t.encode().split() if t else [] for t in texts]
        self.counts = np.array([len(t) for t in self.texts], np.int64)
        coded = pa.array([w for t in self.texts for w in t], pa.binary()).dictionary_encode()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        words = hashes[coded.indices.to_numpy()] if len(coded) else hashes
        self.text_of = np.repeat(np.arange(len(texts)), self.counts)
        n = max(0, len(words) - window + 1)
        #: Where windows start; none runs from one text into the next.
        self.starts = np.flatnonzero(self.text_of[:n] == self.text_of[window - 1:])
        self.windows = _runs(words, window)[self.starts]
        phrases = _runs(words, window // 2)
        least = phrases[:n].copy()
        for i in range(1, window - window // 2 + 1):
            np.minimum(least, phrases[i:i + n], out=least)
        self.phrases = least[self.starts]


def text_blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """Texts in blocks, ordered by id; a block holds those of one task up to ``block_chars`` characters."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, held = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            rows.sort(key=lambda r: _NO_ID if r[0] is None else r[0])
            return pa.RecordBatch.from_arrays([
                pa.array([number]), pa.array([[r[0] for r in rows]], pa.list_(pa.int64())),
                pa.array([[r[1] for r in rows]], pa.list_(pa.string()))], ["block", "ids", "texts"])

        for batch in batches:
            for row in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                if rows and held + len(row[1] or "") > block_chars:
                    yield block()
                    number, rows, held = number + 1, [], 0
                rows.append(row)
                held += len(row[1] or "")
        if rows:
            yield block()

    return docs.mapInArrow(deal, "block long, ids array<long>, texts array<string>")


def _exchange(asked: DataFrame, earlier_only: bool) -> DataFrame:
    """Tell each block which of its fingerprints other blocks have as well.

    ``asked``: ``block``, ``list`` (fingerprints of one list meet), and the
    binary columns ``keys`` and ``ids`` (the first text that has each).  With
    ``earlier_only``, the block with the smallest id is not told.
    """
    def answer(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        ids = np.concatenate([np.frombuffer(i, np.int64) for i in table["ids"].to_pylist()])
        block = np.repeat(table["block"].to_numpy(), [len(k) for k in keys])
        key = np.concatenate(keys)
        order = np.lexsort((block, ids, key)) if earlier_only else np.lexsort((block, key))
        key, block = key[order], block[order]
        told = np.concatenate([[False], key[1:] == key[:-1]])
        if not earlier_only:
            told[:-1] |= told[1:]
        key, block = key[told], block[told]
        order = np.argsort(block, kind="stable")
        blocks, first = np.unique(block[order], return_index=True)
        parts = np.split(key[order], first[1:]) if len(blocks) else []
        return pa.table({"block": pa.array(blocks, pa.int64()), "keys": pa.array([p.tobytes() for p in parts], pa.binary())})

    return (asked.groupBy("list").applyInArrow(answer, "block long, keys binary")
            .groupBy("block").agg(F.collect_list("keys").alias("keys")))


def _told(keys: pa.Scalar) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(keys.as_py() or []), np.uint64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    at = np.minimum(np.searchsorted(known, values), max(0, len(known) - 1))
    return known[at] == values if len(known) else np.zeros(len(values), bool)


def without_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text",
                              block_chars: int = 8 << 20, lists: int | None = None) -> DataFrame:
    """Remove every word inside a window of words that also starts earlier.

    Earlier means in a text with a smaller id, or before in the same text.
    Windows are judged on the input, not on what is left.  Returns id,
    ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by one
    space).  Words are runs of anything but ASCII white space.  NULL texts have
    none, and texts with fewer words than ``window`` stay whole.  A NULL id
    comes before all others; of rows that share an id, those of the block
    written first.  An empty table gives no rows.  ``lists`` is the number of
    tasks that compare fingerprints, by default the session's shuffle
    partitions.
    """
    lists = lists or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = stored_by(text_blocks(source, block_chars), "block", lists, "text-blocks")

    def asking(choose: Callable[[Block, np.ndarray], np.ndarray]) -> Callable:
        """Send the fingerprints that ``choose`` gives for each window, each with its first text."""
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    own = Block(batch["texts"][i].as_py(), window)
                    keys, picked = choose(own, _told(batch["keys"][i]))
                    keys, first = np.unique(keys, return_index=True)
                    ids = batch["ids"][i].values.fill_null(int(_NO_ID)).to_numpy()[own.text_of[own.starts[picked]][first]]
                    home = (keys % np.uint64(lists)).astype(np.int64)
                    order = np.argsort(home, kind="stable")
                    ends = np.searchsorted(home[order], np.arange(lists + 1))
                    for home, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
                        if a < b:
                            yield pa.RecordBatch.from_arrays([
                                batch["block"].slice(i, 1), pa.array([home], pa.int32()),
                                pa.array([keys[order[a:b]].tobytes()]), pa.array([ids[order[a:b]].tobytes()])],
                                ["block", "list", "keys", "ids"])
        return ask

    asked = "block long, list int, keys binary, ids binary"
    everything = lambda own, _: (own.phrases, np.arange(len(own.phrases)))
    recurring = lambda own, told: (own.windows[at := np.flatnonzero(_among(own.phrases, told))], at)
    phrases = _exchange(blocks.withColumn("keys", F.array().cast("array<binary>"))
                        .mapInArrow(asking(everything), asked), earlier_only=False)
    windows = _exchange(blocks.join(phrases, "block").mapInArrow(asking(recurring), asked), earlier_only=True)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = Block(batch["texts"][i].as_py(), window)
                repeated = np.ones(len(own.windows), bool)
                repeated[np.unique(own.windows, return_index=True)[1]] = False
                repeated |= _among(own.windows, _told(batch["keys"][i]))
                change = np.zeros(len(own.text_of) + window + 1, np.int64)
                np.add.at(change, own.starts[repeated], 1)
                np.add.at(change, own.starts[repeated] + window, -1)
                stays = np.cumsum(change)[:len(own.text_of)] == 0
                ends = np.cumsum(own.counts)
                kept = [b" ".join(w for w, s in zip(words, stays[end - len(words):end].tolist()) if s)
                        if not stays[end - len(words):end].all() else b" ".join(words)
                        for words, end in zip(own.texts, ends)]
                removed = np.bincount(own.text_of[~stays], minlength=len(own.counts))
                yield pa.RecordBatch.from_arrays([
                    batch["ids"][i].values, pa.array(own.counts), pa.array(removed.astype(np.int64)),
                    pa.array([k.decode() for k in kept], pa.string())], ["id", "n_words", "n_removed", "kept"])

    return (blocks.join(windows, "block", "left")
            .mapInArrow(remove, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col))


def document_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without windows of 20 words that occur earlier."""
    left = without_repeated_passages(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
