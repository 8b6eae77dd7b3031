"""The queries over stored documents against plain versions over the same rows."""

import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roadpulse.llm import (byte_bpe, decontamination, near_duplicates, personal_data, repeated_passages, sharding,
                           token_counts, token_files, toxicity)
from roadpulse.llm.tokenizers import rank_encoding, tokenizer_file
from tests.llm.test_similarity import near_rows
from tests.support import data_dir


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in sorted(rows)}


def digest(text):
    return sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def found(df, *columns):
    rows = {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}
    return dict(sorted(rows.items()))


def test_near_duplicate_report(spark, tables, texts):
    got = found(near_duplicates.document_near_duplicates(spark, tables), "n_shingles", "component_id", "kept")
    assert got == {i: (n, c, i == c) for i, n, c in near_rows(list(texts.items()), 85)}


def test_round_trip_report(spark, tables, texts):
    encoding = rank_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = {i: encoding.encode_ordinary(t) for i, t in texts.items()}
    got = found(byte_bpe.document_round_trip(spark, tables), "n_tokens", "ids_sha256", "decoded_sha256")
    assert got == {i: (len(ids[i]), digest(" ".join(map(str, ids[i]))), digest(t)) for i, t in texts.items()}


def test_token_reports(spark, tables, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    got = found(token_counts.document_token_counts(spark, tables), "n_bytes", "n_tokens", "over_limit")
    assert got == {i: (len(t.encode()), len(ids[i]), len(ids[i]) > 512) for i, t in texts.items()}
    want, start = {}, 0
    for i in texts:
        own = np.array([*ids[i], 0], "<u4")
        want[i] = start, len(own), crc32(own.tobytes())
        start += len(own)
    assert found(token_files.document_token_files(spark, tables), "start", "n_tokens", "ids_crc32") == want


def test_repeated_passage_report(spark, tables, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        want[i] = len(words), len(gone), digest(" ".join(w for at, w in enumerate(words) if at not in gone))
    got = found(repeated_passages.document_repeated_passages(spark, tables), "n_words", "n_removed", "kept_sha256")
    assert got == want


def test_benchmark_report(spark, tables, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))

    windows = {}
    for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect():
        own = words(r["text"])
        for at in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[at:at + 10]), set()).add(str(r["item_id"]))
    widths, want = {len(w) for w in windows}, {}
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for width in widths:
            for at in range(len(own) - width + 1):
                if tuple(own[at:at + width]) in windows:
                    hit |= set(range(at, at + width))
                    items |= windows[tuple(own[at:at + width])]
        want[i] = len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)
    got = found(decontamination.contaminated_documents(spark, tables), "n_words", "n_hit", "n_items", "items_sha256",
                "contaminated")
    assert got == want


def test_personal_data_report(spark, tables, texts):
    def luhn(digits):
        return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    want = {}
    for i, text in texts.items():
        spans = sorted((m.start(), k, kind, m.end()) for k, (kind, (pattern, ok)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, text) if ok(m.group()))
        count = Counter(kind for _, _, kind, _ in spans)
        want[i] = *(count[k] for k in kinds), digest(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in spans))
    report = personal_data.document_personal_data(spark, tables)
    got = found(report, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    assert {i: row[:5] for i, row in got.items()} == want
    assert all(sum(row[:4]) <= len(row[5].split(",")) for row in got.values() if row[5])


def test_shard_report(spark, tables, texts):
    rows = sharding.shard_documents(spark, tables).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {
        i: (len(t.encode()) + 1, crc32(t.encode())) for i, t in texts.items()}
    for shard in range(16):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    homes = {}
    for r in rows:
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert all(len(h) == 1 for h in homes.values())


def test_toxicity_report(spark, tables, texts):
    got = found(toxicity.document_toxicity(spark, tables), "held_out", "score", "predicted")
    assert list(got) == list(texts)
    assert all(held == (crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1 and predicted == (score >= 0.5)
               for i, (held, score, predicted) in got.items())


def test_stages_take_what_the_one_before_kept(spark, tables, texts, tmp_path):
    """Documents made up for the test: an exact copy, a benchmark passage, an address, no text, and an extra column."""
    passage = next(r["text"] for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()
                   if len((r["text"] or "").split()) > 12)
    plain = "The bridge over the northern river opens for ships at noon and closes again before the evening trains."
    rows = [(1, plain), (2, plain), (3, f"Read this: {passage}"), (4, f"{plain[:40]} and write to ann@example.com today."),
            (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, None, "made-up", len(t or ""), i) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int, node int")
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0, name
        columns = docs.columns
        path = os.path.join(tmp_path, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
        if name == "personal data":
            kept = {r["doc_id"]: r["text"] for r in docs.collect()}
            assert set(kept) == {1, 4, 5, 6} and kept[1] == plain
            assert "ann@example.com" not in kept[4] and kept[4].startswith(plain[:40]) and not kept[5]
    encoding = rank_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    assert {r["doc_id"]: encoding.decode(r["ids"]) for r in docs.collect()} == {i: t or "" for i, t in kept.items()}
