"""Binary files of token ids with Elias-Fano document boundaries.

One file holds a run of documents in ascending id order::

    magic, bytes an id, length of each index      header
    all ids of all documents, one after another   little-endian unsigned
    document ends (ids up to and with each one)   Elias-Fano
    document ids less the smallest one            Elias-Fano

The manifest, one row for each file, is the list of what a complete write made.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm import elias_fano
from roadpulse.llm.tables import read_table, stored
from roadpulse.llm.tokenizers import slices, tokenizer_file, word_encoder
from roadpulse.session import run_folder

_MAGIC = b"TOKIDS01"
_HEADER = struct.Struct("<8sBQQQqQ")
MANIFEST = "path string, part long, n_docs long, n_ids long"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file, local or remote."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", uri))


def pack(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one file: the ids of documents, each with its length; NULL document ids come first."""
    nulls = sum(d is None for d in doc_ids)
    known = np.array(doc_ids[nulls:], np.int64)
    least = int(known[0]) if len(known) else 0
    ends = elias_fano.encode(np.cumsum(lengths))
    docs = elias_fano.encode(known - least)
    header = _HEADER.pack(_MAGIC, ids.itemsize, ids.nbytes, len(ends), len(docs), least, nulls)
    return b"".join([header, ids.tobytes(), ends, docs])


class TokenFile:
    """Reads one file: its document ids and ends, and the ids of any documents."""

    def __init__(self, uri: str):
        store, path = open_store(uri)
        self.file = store.open_input_file(path)
        magic, self.id_bytes, self.body, ends, docs, self.least, self.nulls = _HEADER.unpack(
            self.file.read_at(_HEADER.size, 0))
        if magic != _MAGIC:
            raise ValueError(f"{uri} holds no token ids")
        self.ends = elias_fano.EliasFano(self.file.read_at(ends, _HEADER.size + self.body))
        self.docs = elias_fano.EliasFano(self.file.read_at(docs, _HEADER.size + self.body + ends))

    def __len__(self) -> int:
        return len(self.ends)

    def doc_ids(self) -> list[int | None]:
        return [None] * self.nulls + (self.docs.values() + self.least).tolist()

    def ids(self, first: int, last: int | None = None) -> np.ndarray:
        """The ids of documents ``first`` up to but without ``last``, in one read."""
        start = self.ends.select(first - 1) if first else 0
        end = self.ends.select((first + 1 if last is None else last) - 1)
        data = self.file.read_at((end - start) * self.id_bytes, _HEADER.size + start * self.id_bytes)
        return np.frombuffer(data, f"<u{self.id_bytes}")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text", file_bytes: int = 64 << 20) -> DataFrame:
    """Encode texts and write them in ascending id order; returns the manifest.

    ``id_col`` must be an integer.  Each document's ids are followed by
    ``end_id``; a NULL or empty text has only that.  NULL ids come first, and
    repeated ids follow each other in the order of a hash of their texts.  A
    file ends with the document that fills ``file_bytes``.  A repeated task
    replaces its own files by equal ones.  An empty table writes no file.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("tie"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context, encoder = TaskContext.get(), word_encoder(tokenizer)
        store, base = open_store(folder)
        number, doc_ids, lengths, ids, held = 0, [], [], [], 0

        def flush() -> pa.RecordBatch:
            path = f"{base}/{context.partitionId():06d}-{number:06d}.ids"
            draft = f"{path}.{context.taskAttemptId()}"
            with store.open_output_stream(draft) as out:
                out.write(pack(doc_ids, np.concatenate(lengths), np.concatenate(ids)))
            store.move(draft, path)
            return pa.RecordBatch.from_pylist([{
                "path": f"{folder}/{path.rsplit('/', 1)[1]}", "part": (context.partitionId() << 32) + number,
                "n_docs": len(doc_ids), "n_ids": held}])

        for batch in batches:
            for part in slices(batch):
                found, ends = encoder.encode(part["text"])
                found = np.insert(found, ends, end_id)
                ends, own, first = ends + np.arange(1, len(part) + 1), part["id"].to_pylist(), 0
                while first < len(part):
                    start = int(ends[first - 1]) if first else 0
                    full = file_bytes // encoder.id_bytes - held
                    last = min(len(part), int(np.searchsorted(ends, start + full)) + 1)
                    doc_ids += own[first:last]
                    lengths.append(np.diff(ends[first:last], prepend=start))
                    ids.append(found[start:ends[last - 1]])
                    held += len(ids[-1])
                    if ends[last - 1] - start >= full:
                        yield flush()
                        number, doc_ids, lengths, ids, held = number + 1, [], [], [], 0
                    first = last
        if doc_ids:
            yield flush()

    return stored(ordered.select("id", "text").mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, batch_ids: int = 1 << 20) -> DataFrame:
    """Read the files of a manifest back, one row for each document.

    Returns ``doc_id``, ``start`` (the number of ids of all documents before
    it) and ``ids`` (little-endian unsigned 32-bit integers).
    """
    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    files = manifest.withColumn("before", before).select("path", "before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source = TokenFile(row["path"])
                ends, doc_ids, first = source.ends.values(), source.doc_ids(), 0
                while first < len(source):
                    start = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, start + batch_ids)))
                    own = np.concatenate([[start], ends[first:last]])
                    data = source.ids(first, last).astype("<u4").tobytes()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids[first:last], pa.int64()), pa.array(row["before"] + own[:-1], pa.int64()),
                        pa.Array.from_buffers(pa.binary(), last - first, [
                            None, pa.py_buffer(((own - start) * 4).astype(np.int32).tobytes()), pa.py_buffer(data)]),
                    ], ["doc_id", "start", "ids"])
                    first = last

    # A task for each file: the rows are few and short, but what they name is not.
    return (files.repartition(max(1, manifest.count()))
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def document_token_files(spark: SparkSession, tables: str, tokenizer: str | None = None,
                         folder: str | None = None) -> DataFrame:
    """Write every document's token ids to binary files and report what they hold."""
    manifest = write_token_files(read_table(spark, tables, "documents"),
                                 tokenizer or tokenizer_file("byte_bpe_50k.json"),
                                 folder or run_folder(spark, "token-files"))
    return read_token_files(manifest).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
