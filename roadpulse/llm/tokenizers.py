"""Tokenizer files, and encoding that looks up each word it has met before.

Byte-level BPE never merges across the start of a run of white space, so a text
cut before such runs encodes to the concatenated ids of its pieces.  Natural
text repeats its words, which makes the lookup several times faster than
encoding whole texts.  Cutting, numbering and putting together work on whole
Arrow arrays; Python meets only a batch's distinct words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from roadpulse.llm.arrays import gather_runs, spans

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def word_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each space that follows a visible character.

    Returns the pieces of all texts and the number of pieces up to and with each
    text.  Joined again, the pieces are the texts; NULL and empty texts have
    none.  White space of other scripts has two bytes after C2, or three, so
    only after ASCII and other two-byte characters is a cut sure to be right.
    """
    texts = texts.cast(pa.string()).fill_null("")
    if not len(texts):
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first, bounds = int(bounds[0]), bounds - bounds[0]
    size = int(bounds[-1])
    raw = np.frombuffer(data, np.uint8, size, first) if size else np.zeros(0, np.uint8)
    space = np.flatnonzero(raw == 0x20)
    space = space[space > 0]
    before, lead = raw[space - 1], raw[space - 2]
    visible = ((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0))
    cut = np.zeros(size + 1, bool)
    cut[space[visible]] = True
    cut[bounds] = True
    ends = np.flatnonzero(cut).astype(np.int32)
    pieces = pa.Array.from_buffers(pa.string(), len(ends) - 1, [
        None, pa.py_buffer(ends.tobytes()), data.slice(first, size) if size else pa.py_buffer(b"")])
    return pieces, np.searchsorted(ends, bounds[1:])


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text, or one longer text."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    for first, last in spans(sizes, max_bytes):
        yield batch.slice(first, last - first)


class WordEncoder:
    """Encodes with a tokenizer or rank file, each distinct word once.

    Ids are little-endian unsigned integers of ``id_bytes`` bytes, without
    special tokens for begin and end.  At most ``max_words`` words are
    remembered; then the memory starts afresh.
    """

    def __init__(self, path: str, max_words: int = 1_000_000, max_chars: int = 200):
        if path.endswith(".json"):
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_file(path)
            size = tokenizer.get_vocab_size()
            self._encode = lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        else:
            encoding = rank_encoding(path)
            size = encoding.n_vocab
            self._encode = lambda words: [encoding.encode_ordinary(w) for w in words]
        self.id_bytes = 2 if size <= 1 << 16 else 4
        self.kind = f"<u{self.id_bytes}"
        self.max_words, self.max_chars = max_words, max_chars
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and the number of ids up to and with each word."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(self.known) + len(new) > self.max_words:
            self.known, new = {}, distinct
        for i in range(0, len(new), 10_000):
            part = new[i:i + 10_000]
            for w, ids in zip(part, self._encode(part)):
                self.known[w] = np.array(ids, self.kind).tobytes()
        found = [self.known[w] for w in distinct]
        for w in new:
            if len(w) > self.max_chars:
                del self.known[w]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found))) // self.id_bytes
        return gather_runs(np.frombuffer(b"".join(found), self.kind), ends,
                           coded.indices.to_numpy(zero_copy_only=False))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the number of ids up to and with each text."""
        pieces, piece_ends = word_pieces(texts)
        ids, ends = self.encode_words(pieces)
        return ids, np.concatenate([[0], ends])[piece_ends]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and file, kept from task to task."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def rank_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tiktoken encoding of a rank file, without special tokens."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
