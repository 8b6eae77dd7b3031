import random

from roadpulse.llm.byte_bpe import decode_ids, encode_texts, word_blocks
from roadpulse.llm.tokenizers import rank_encoding, tokenizer_file
from tests.llm.conftest import ODD_TEXTS

RANKS = "byte_bpe_50k.tiktoken"


def check(docs, texts, **options):
    path = tokenizer_file(RANKS)
    encoding = rank_encoding(path)
    rows = decode_ids(encode_texts(docs, path, decoded_col="again", **options), path).collect()
    assert all(r["decoded"] == r["again"] for r in rows)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in rows), key=key) == sorted(
        ((i, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts), key=key)


def test_odd_rows(spark, odd_docs):
    check(odd_docs, ODD_TEXTS)
    check(odd_docs.limit(0), [])


def test_other_texts_in_few_lists(spark):
    rng = random.Random(2)
    pieces = ["the", " the", "\n", "  ", "it's", "漢字", "3.14", "\t", "!?", "x" * 300, "<|endoftext|>", "é"]
    texts = [(i, "".join(rng.choice(pieces) for _ in range(rng.randrange(60)))) for i in range(300)]
    check(spark.createDataFrame(texts, "doc_id int, text string"), texts, lists=2)


def test_blocks_are_bounded(spark):
    docs = spark.createDataFrame([(i, "some words here " * 20) for i in range(50)], "id int, text string").coalesce(1)
    blocks = word_blocks(docs, 3, block_bytes=1000).collect()
    assert [len(b["ids"]) for b in blocks] == [3] * 16 + [2]
    assert all(len(b["words"]) == 3 and len(b["refs"]) == 4 * sum(b["counts"]) for b in blocks)
