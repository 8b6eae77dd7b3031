import random
import re

from roadpulse.llm.decontamination import COVERED, benchmark_matches, without_benchmark
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def by_scanning(docs, items, window):
    """Every window of every item against every place of every document."""
    out = []
    for doc_id, text in docs:
        own, found, hit = words(text), set(), set()
        for name, item in items:
            item = words(item)
            size = min(window, len(item))
            for first in range(len(item) - size + 1) if item else []:
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == item[first:first + size]:
                        found.add((str(name), at, at + size))
                        hit.update(range(at, at + size))
        out.append((doc_id, len(own), tuple(sorted(found)), len(hit)))
    return sorted(out, key=str)


def found(spark, docs, items, window):
    matches = benchmark_matches(docs, spark.createDataFrame(items, "item_id int, text string"), window)
    return sorted(((r["doc_id"], r["n_words"], tuple(sorted(set(map(tuple, r["matches"])))), r["hit"])
                   for r in matches.selectExpr("*", f"{COVERED} as hit").collect()), key=str)


def test_equals_scanning(spark):
    rng = random.Random(11)
    vocabulary = [*"abcdefgh", "É", "x1"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([9, 12, 5, 2, 1, 0, 4])] + [(7, None), (8, "absent words only"), (0, "a b c")]
    docs = [(i, text(60).upper()) for i in range(40)]
    docs += [(50, f"{text(9)}. {items[1][1]}! {text(3)}"), (50, items[0][1]), (51, items[2][1] * 3), (51, items[2][1] * 3)]
    for window in (4, 5):
        frame = spark.createDataFrame(docs, "doc_id int, text string")
        assert found(spark, frame, items, window) == by_scanning(docs, items, window)


def test_near_match(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "zero " + item.replace("five", "5")), (2, item.replace(" ", ", "))],
                                 "doc_id int, text string")
    more = spark.createDataFrame([(3, "three three three")] * 5 + [(4, "five " * 9)], "doc_id int, text string")
    rows = {r["doc_id"]: r for r in benchmark_matches(
        docs.union(more), spark.createDataFrame([(1, item)], "item_id int, text string")).collect()}
    assert [tuple(m) for m in rows[1]["near_matches"]] == [("1", 1, 11)] and rows[1]["matches"] == []
    assert [tuple(m) for m in rows[2]["matches"]] == [("1", 0, 10)] and rows[2]["near_matches"] == []


def test_near_match_with_any_words_changed(spark):
    item = "one two three four five six seven eight nine ten"
    texts = {  # Each word of the item is rare here, or missing from all texts.
        "zero one two three four 5 six seven eight nine ten": (1, 11),
        "zero one two three four 5 six 7 eight nine ten": (1, 11),
        "one two three four five and six seven eight nine ten": (0, 11),
        "so one two three four six seven eight nine ten": (1, 10),
        "one two and three four five six seven nine ten": (0, 10),
        "one 2 three 4 five 6 seven eight nine ten": None,
        "ten nine eight seven six five four three two one": None,
    }
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    for rows in [list(texts), *([t] for t in list(texts)[:2])]:
        found = benchmark_matches(spark.createDataFrame(enumerate(rows), "doc_id int, text string"), items).collect()
        assert {rows[r["doc_id"]]: [tuple(m) for m in r["near_matches"]] for r in found} == {
            t: [("1", *texts[t])] if texts[t] else [] for t in rows}
        assert not any(r["matches"] for r in found)


def word_edits(a, b):
    """Words to replace, insert or leave out between two lists."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_matches_of_changed_copies(spark):
    rng = random.Random(5)
    items = [(i, " ".join(f"w{rng.randrange(400)}" for _ in range(14))) for i in range(12)]
    docs = []
    for doc_id in range(60):
        own = items[doc_id % 12][1].split()[2:12]
        for _ in range(doc_id % 3):
            at, change = rng.randrange(1, len(own) - 1), rng.choice("ril")
            own[at:at + (change != "i")] = [] if change == "l" else [f"new{rng.randrange(99)}"]
        around = [f"w{rng.randrange(400)}" for _ in range(30)]
        docs.append((doc_id, " ".join(around[:15] + own + around[15:])))
    matches = benchmark_matches(spark.createDataFrame(docs, "doc_id int, text string"),
                                spark.createDataFrame(items, "item_id int, text string"))
    assert "Python" not in matches._jdf.queryExecution().executedPlan().toString()
    texts, rows = dict(docs), {r["doc_id"]: r for r in matches.collect()}
    for doc_id, row in rows.items():
        item = str(doc_id % 12)
        assert any(m["item"] == item for m in [*row["matches"], *row["near_matches"]]), texts[doc_id]
        for m in row["near_matches"]:
            wanted, own = dict(items)[int(m["item"])].split(), texts[doc_id].split()[m["start"]:m["end"]]
            assert 1 <= min(word_edits(wanted[i:i + 10], own) for i in range(5)) <= 2 or own in [
                wanted[i:i + 10] for i in range(5)]


def test_odd_rows(spark, odd_docs):
    items = [(1, "fox jumps over the lazy"), (2, "word word"), (3, "漢字"), (None, "id here")]
    rows = [r for r in found(spark, odd_docs, items, 3)]
    small = [(i, t) for i, t in ODD_TEXTS if len(t or "") < 1000]
    assert [r for r in rows if r[1] < 1000] == [
        (i, n, tuple(sorted(("" if m[0] == "None" else m[0], *m[1:]) for m in ms)), h)
        for i, n, ms, h in sorted(by_scanning(small + [(9, "x")], items, 3), key=str)]
    assert [r[3] for r in rows if r[1] == 30000] == [30000]
    assert benchmark_matches(odd_docs.limit(0), odd_docs.selectExpr("doc_id as item_id", "text")).count() == 0
    none = benchmark_matches(odd_docs, odd_docs.selectExpr("doc_id as item_id", "text").limit(0))
    assert none.filter("size(matches) > 0").count() == 0 and none.count() == len(ODD_TEXTS)


def test_rows_without_matches_stay_whole(spark, odd_docs):
    items = spark.createDataFrame([(1, "fox jumps over the lazy dog")], "item_id int, text string")
    kept = without_benchmark(odd_docs, items)
    assert kept.columns == odd_docs.columns
    assert kept.count() == sum("fox" not in (t or "") for _, t in ODD_TEXTS)
