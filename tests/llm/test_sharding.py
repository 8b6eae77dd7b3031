import random
from collections import defaultdict
from hashlib import md5
from zlib import crc32

from roadpulse.llm import sharding
from roadpulse.llm.sharding import balanced_shards
from tests.llm.conftest import ODD_TEXTS


def least_capacity(sizes, shards):
    """By trying every capacity, filling shard after shard."""
    capacity = max(sizes)
    while True:
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        if used <= shards:
            return capacity
        capacity += 1


def check(spark, texts, shards, **options):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = balanced_shards(docs, shards, **options).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text_crc32"], r["size"]) for r in rows) == sorted(
        (i is None, i or 0, crc32((t or "").encode()), len((t or "").encode()) + 1) for i, t in texts)
    groups, slots, loads = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in rows:
        groups[r["text_crc32"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
        loads[r["shard"]] += r["size"]
    assert all(len(s) == 1 for s in groups.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(0 <= s < shards for s in slots)
    return loads


def test_largest_shard_is_as_small_as_possible(spark):
    import hashlib
    rng = random.Random(5)
    texts = [(i, "ab" * rng.choice([1, 3, 50, 400]) + str(rng.randrange(250))) for i in range(600)]
    for digits in (1, 3):
        loads = check(spark, texts, 7, block_digits=digits)
        groups = defaultdict(int)
        for _, t in texts:
            groups[hashlib.md5(t.encode()).hexdigest()] += len(t) + 1
        assert max(loads.values()) == least_capacity([groups[k] for k in sorted(groups)], 7)


def test_parts_are_split_step_by_step(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MOST_TOTALS", 512)
    texts = [(i, f"{i} " + "ab" * (i % 97) * (40 if i % 211 == 5 else 1)) for i in range(1500)]
    loads = check(spark, texts, 5, block_digits=1)
    sizes = [len(t) + 1 for _, t in sorted(texts, key=lambda row: md5(row[1].encode()).hexdigest())]
    assert max(loads.values()) == least_capacity(sizes, 5)


def test_one_text_holds_most_rows(spark):
    loads = check(spark, [(i, "same" if i % 3 else f"other {i}") for i in range(300)], 4)
    assert max(loads.values()) >= 200 * 5


def test_driver_reads_few_totals_beside_a_frequent_text(spark, monkeypatch):
    # The digest of "same 0" starts with 0, so nearly all other texts come after it.
    docs = spark.range(300_000).selectExpr("id as doc_id", "if(id % 3 = 0, 'same 0', concat('other ', id)) as text")
    read, to_pandas = [], type(docs).toPandas

    def counted(df):
        read.append(len(found := to_pandas(df)))
        return found

    monkeypatch.setattr(type(docs), "toPandas", counted)
    loads = balanced_shards(docs).groupBy("shard").agg({"size": "sum"}).collect()
    assert max(r[1] for r in loads) == 100_000 * len("same 0 ")
    assert max(read) <= 65536


def test_other_texts_spread_evenly_beside_a_frequent_one(spark):
    loads = check(spark, [(i, f"other {i:05}" if i % 3 else "same " * 4) for i in range(6000)], 8)
    *others, largest = sorted(loads.values())
    assert largest == 2000 * 21 and len(others) == 7
    # The frequent text parts the others in two; each side has whole shards.
    assert others[-1] < 1.3 * others[0]


def test_odd_rows_and_extra_columns(spark, odd_docs):
    check(spark, ODD_TEXTS, 16)
    assert balanced_shards(odd_docs).columns == ["doc_id", "size", "text_crc32", "shard", "slot"]
    assert balanced_shards(odd_docs).count() == len(ODD_TEXTS)
    assert balanced_shards(odd_docs.limit(0)).count() == 0
