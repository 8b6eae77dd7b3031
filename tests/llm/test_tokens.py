import os
from zlib import crc32

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadpulse.llm.token_counts import CACHE_SCHEMA, count_tokens
from roadpulse.llm.token_files import TokenFile, read_token_files, write_token_files
from roadpulse.llm.tokenizers import WordEncoder, tokenizer_file, word_pieces
from tests.llm.conftest import ODD_TEXTS

SPACES = st.text(st.sampled_from("ab.'s1 \t\n\r\x0b\x1c\x85\xa0 　᠎​\0é漢"), max_size=40)


@settings(max_examples=300, deadline=None)
@given(SPACES | st.text(max_size=40))
def test_word_lookup_equals_encoding_whole_texts(text):
    path = tokenizer_file("byte_bpe_50k.json")
    global ENCODER, WHOLE
    if "ENCODER" not in globals():
        ENCODER, WHOLE = WordEncoder(path, max_words=50), Tokenizer.from_file(path)
    texts = [" é", text, None, text + "<|endoftext|> x", "", text]
    pieces, ends = word_pieces(pa.array(texts).slice(1))
    assert "".join(pieces[:int(ends[0])].to_pylist()) == text
    ids, ends = ENCODER.encode(pa.array(texts).slice(1))
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == [
        WHOLE.encode(t or "", add_special_tokens=False).ids for t in texts[1:]]


def whole(tokenizer_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    return lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids


def test_counts_and_cache(spark, odd_docs, tokenizer_dir, tmp_path):
    encode, path, cache = whole(tokenizer_dir), tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "cache")
    os.mkdir(cache)
    got = count_tokens(odd_docs, path, cache).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(
        ((i, len((t or "").encode()), len(encode(t))) for i, t in ODD_TEXTS), key=key)
    stored = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache).count()
    distinct = len({t or "" for _, t in ODD_TEXTS})
    assert stored() == distinct
    count_tokens(odd_docs, path, cache)
    assert stored() == distinct
    more = spark.createDataFrame([(1, "something new"), (2, None)], "doc_id long, text string")
    assert count_tokens(more, path, cache).count() == 2
    assert stored() == distinct + 1
    assert count_tokens(more.limit(0), path, cache).count() == 0


def test_token_files_round_trip(spark, odd_docs, tokenizer_dir, tmp_path):
    encode = whole(tokenizer_dir)
    folder = str(tmp_path / "ids")
    os.mkdir(folder)
    manifest = write_token_files(odd_docs, tokenizer_file("byte_bpe_50k.json"), folder, file_bytes=3000)
    assert manifest.count() > 2
    assert len(os.listdir(folder)) == manifest.count()
    rows = sorted(read_token_files(manifest, batch_ids=100).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((i for i, _ in ODD_TEXTS), key=lambda i: (i is not None, i or 0))
    at = 0
    for r in rows:
        assert r["start"] == at
        at += len(r["ids"]) // 4
    want = sorted(crc32(np.array([*encode(t), 0], "<u4").tobytes()) for _, t in ODD_TEXTS)
    assert sorted(crc32(r["ids"]) for r in rows) == want
    first = TokenFile(manifest.orderBy("part").first()["path"])
    assert first.ids(0).tolist()[-1] == 0
    assert first.ids(0, len(first)).size == first.ends.select(len(first) - 1)


def test_no_documents_write_no_files(spark, odd_docs, tmp_path):
    manifest = write_token_files(odd_docs.limit(0), tokenizer_file("byte_bpe_50k.json"), str(tmp_path))
    assert manifest.count() == 0
    assert read_token_files(manifest).count() == 0
