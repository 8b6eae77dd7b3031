"""Byte-level BPE over a corpus: each distinct word is encoded once.

Texts are cut into words with their leading space.  A block of texts keeps the
sequence of its words as positions in its own word list.  Only the word lists
are shuffled, by word, so that one task encodes all copies of a word; the ids
return to the blocks, where each text is put together by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.arrays import gather_runs, spans
from roadpulse.llm.tables import read_table, stored_by
from roadpulse.llm.tokenizers import WordEncoder, rank_encoding, slices, tokenizer_file, word_pieces

#: Words or ids to put together at a time.
_VALUES = 1 << 18


def _runs(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list array over runs of values."""
    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values, kind))


def _packed(words: list[bytes]) -> bytes | None:
    """A word list in little room; the byte FF never occurs in UTF-8."""
    return zstandard.compress(b"\xff".join(words)) if words else None


def _unpacked(packed: bytes) -> list[str]:
    return [w.decode() for w in zstandard.decompress(packed).split(b"\xff")]


def word_blocks(docs: DataFrame, lists: int, block_bytes: int = 16 << 20) -> DataFrame:
    """Turn texts into blocks of word positions, each with its word lists.

    ``docs``: ``id`` and ``text``.  A block holds texts of one task up to
    ``block_bytes`` bytes, or one longer text.  Its distinct words are dealt to
    ``lists`` lists by a hash and numbered list by list.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, counts, held, parts = TaskContext.get().partitionId() << 32, [], [], 0, []

        def block() -> pa.RecordBatch:
            coded = pa.chunked_array(parts, pa.string()).combine_chunks().dictionary_encode()
            if isinstance(coded, pa.ChunkedArray):
                coded = coded.combine_chunks()
            distinct = [w.encode() for w in coded.dictionary.to_pylist()]
            home = np.fromiter((crc32(w) % lists for w in distinct), np.int64, len(distinct))
            # In alphabetical order, neighbours share beginnings and take little room.
            order = pc.sort_indices(coded.dictionary).to_numpy().astype(np.int64)
            order = order[np.argsort(home[order], kind="stable")]
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order), dtype=np.uint32)
            refs = place[coded.indices.to_numpy(zero_copy_only=False)] if len(order) else np.zeros(0, np.uint32)
            ends = np.searchsorted(home[order], np.arange(lists), "right")
            own = [_packed([distinct[i] for i in part]) for part in np.split(order, ends[:-1])]
            rows = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
                pa.array([np.concatenate(counts)], pa.list_(pa.int32())),
                pa.array([refs.astype("<u4").tobytes()], pa.binary()),
                pa.array([own], pa.list_(pa.binary()))],
                ["block", "ids", "counts", "refs", "words"])

        for batch in batches:
            for part in slices(batch, max_bytes=min(block_bytes, 4 << 20)):
                size = pc.sum(pc.binary_length(part["text"])).as_py() or 0
                if ids and held + size > block_bytes:
                    yield block()
                    number, ids, counts, held, parts = number + 1, [], [], 0, []
                pieces, ends = word_pieces(part["text"])
                ids.append(part["id"])
                counts.append(np.diff(ends, prepend=0).astype(np.int32))
                parts.append(pieces)
                held += size
        if ids:
            yield block()

    return docs.mapInArrow(cut, f"block long, ids array<{id_type}>, counts array<int>, refs binary, "
                                "words array<binary>")


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                 lists: int | None = None, decoded_col: str | None = None) -> DataFrame:
    """Encode every text with a rank file; returns its id and ``ids`` (array of int).

    The ids are those that tiktoken gives for the whole text, without special
    tokens.  NULL and empty texts have none.  NULL and repeated document ids
    keep their rows, and an empty table gives none.  ``lists`` is the number of
    tasks that encode words, by default the session's shuffle partitions.
    ``decoded_col`` adds the bytes that the ids stand for, as ``decode_ids``
    does, in the same tasks.
    """
    spark = docs.sparkSession
    lists = lists or int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()

    # Bucketed by block, so the positions stay where they are when the ids come back.
    blocks = stored_by(word_blocks(source, lists), "block", lists, "word-blocks")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(ranks)
        for batch in batches:
            counts, sizes, packed = [], [], []
            for words in batch["words"]:
                values, ends = encoder.encode_words(pa.array(_unpacked(words.as_py()), pa.string()))
                row = np.diff(ends, prepend=0)
                counts.append(len(row))
                sizes.append(row.astype("u1" if row.max() < 256 else "<u4").tobytes())
                packed.append(values.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["list"], pa.array(counts, pa.int32()), pa.array(sizes, pa.binary()),
                 pa.array(packed, pa.binary())], ["block", "list", "counts", "sizes", "packed"])

    # A task meets all copies of its words, one block's list after another, and remembers what it has encoded.
    encoded = (blocks.select("block", F.posexplode("words").alias("list", "words")).filter("words is not null")
               .repartitionById(lists, "list")
               .mapInArrow(encode, "block long, list int, counts int, sizes binary, packed binary")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("list", "counts", "sizes", "packed")))
                                     .alias("lists")))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = WordEncoder(ranks).kind
        for batch in batches:
            for i in range(len(batch)):
                lists_of = batch["lists"][i].as_py() or []
                flat = np.concatenate([np.zeros(0, np.uint32), *(
                    np.frombuffer(x["packed"], kind) for x in lists_of)]).astype(np.int32)
                ends = np.cumsum(np.concatenate([np.zeros(0, np.int64), *(
                    np.frombuffer(x["sizes"], "u1" if len(x["sizes"]) == x["counts"] else "<u4")
                    for x in lists_of)]).astype(np.int64))
                refs = np.frombuffer(batch["refs"][i].as_buffer(), "<u4")
                ids, counts = batch["ids"][i].values, batch["counts"][i].values.to_numpy()
                word_ends = np.cumsum(counts)
                for first, last in spans(counts, _VALUES):
                    start = int(word_ends[first - 1]) if first else 0
                    values, value_ends = gather_runs(flat, ends, refs[start:int(word_ends[last - 1])])
                    value_ends = np.concatenate([[0], value_ends])
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(first, last - first),
                         _runs(values, value_ends[word_ends[first:last] - start], pa.int32())], ["id", "ids"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = assemble(batches)
        return _decoded(rows, ranks, "ids", decoded_col) if decoded_col else rows

    return (blocks.select("block", "ids", "counts", "refs").join(encoded, "block", "left")
            .mapInArrow(build, f"id {id_type}, ids array<int>" + (f", `{decoded_col}` binary" if decoded_col else ""))
            .withColumnRenamed("id", id_col))


def _decoded(batches: Iterator[pa.RecordBatch], ranks: str, ids_col: str, bytes_col: str) -> Iterator[pa.RecordBatch]:
    encoding = rank_encoding(ranks)
    tokens = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
    flat, ends = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([len(t) for t in tokens])
    for batch in batches:
        sizes = batch[ids_col].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        for first, last in spans(sizes, _VALUES):
            part = batch.slice(first, last - first)
            values, value_ends = gather_runs(flat, ends, part[ids_col].flatten().to_numpy(zero_copy_only=False))
            offsets = np.concatenate([[0], value_ends])[np.concatenate([[0], np.cumsum(sizes[first:last])])]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer(offsets.astype(np.int32).tobytes()), pa.py_buffer(values)])],
                [*part.schema.names, bytes_col])


def decode_ids(encoded: DataFrame, ranks: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of each row stand for.

    Every id is looked up in the table of token bytes, which has one row for
    each token of the vocabulary.  NULL and empty lists give no bytes.
    """
    return encoded.mapInArrow(lambda batches: _decoded(batches, ranks, ids_col, bytes_col),
                              encoded.withColumn(bytes_col, F.lit(b"")).schema)


def document_round_trip(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    ranks = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = encode_texts(read_table(spark, tables, "documents"), ranks, decoded_col="decoded")
    return decoded.selectExpr("doc_id", "cast(size(ids) as long) as n_tokens",
                              "sha2(array_join(cast(ids as array<string>), ' '), 256) as ids_sha256",
                              "sha2(decoded, 256) as decoded_sha256")
