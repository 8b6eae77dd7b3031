import random

import numpy as np
import pytest

from roadpulse.llm.embedding_links import embedding_links
from roadpulse.llm.grouping import components, forest, group_links
from roadpulse.llm.near_duplicates import near_duplicates, shingle_set, signature, without_near_duplicates
from tests.llm.conftest import ODD_TEXTS


def reachable(ids, linked):
    """The smallest id that links lead to, by walking."""
    out = {}
    for start in sorted(ids):
        todo = [start]
        while todo:
            if (at := todo.pop()) not in out:
                out[at] = start
                todo += [j for j in ids if linked(at, j)]
    return out


def test_components_equal_walking(spark):
    rng = random.Random(4)
    edges = {(rng.randrange(300), rng.randrange(300)) for _ in range(170)} | {(1000 + i, 1001 + i) for i in range(40)}
    both = edges | {(b, a) for a, b in edges}
    nodes = sorted({x for e in edges for x in e})
    want = reachable(nodes, lambda a, b: (a, b) in both)
    rows = components(spark.createDataFrame(list(edges), "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {n: c for n, c in want.items() if n != c}
    kept = forest(np.array([5, 9, 2, 7]), np.array([[0, 1, 0, 0], [1, 0, 1, 0], [0, 1, 0, 0], [0, 0, 0, 0]], bool))
    assert sorted(map(tuple, kept.tolist())) == [(5, 2), (9, 2)]


def test_large_groups_lose_no_link(spark):
    """Groups of many blocks: a dense one, a loose one, one of lone members, and few members of great size."""
    rng = random.Random(5)
    members = [(n, n % 3, [rng.gauss(0, 1.5), rng.uniform(0, 90), 5.0 * n][n % 3], 1) for n in range(390)]
    members += [(n, 3, float(n == 2), 100) for n in (0, 1, 2)]
    near = lambda rows: np.abs(np.subtract.outer(*[[m["x"] for m in rows]] * 2)) <= 1
    table = spark.createDataFrame(members, "node long, team long, x double, size int")
    at = {n: [(team, x) for node, team, x, _ in members if node == n] for n in range(390)}
    linked = lambda a, b: any(g == h and abs(x - y) <= 1 for g, x in at[a] for h, y in at[b])
    edges = group_links(table, "team", ["x"], near, block=10, size="size", block_size=50)
    got = {r["node"]: r["component"] for r in components(edges).collect()}
    assert got == {n: c for n, c in reachable(range(390), linked).items() if n != c}


def test_near_copies_meet_one_block_only(spark):
    compared = spark.sparkContext.accumulator(0)

    def near(rows):
        compared.add(len(rows))
        return np.ones((len(rows), len(rows)), bool)

    table = spark.range(400).selectExpr("id as node", "1L as team")
    edges = group_links(table, "team", [], near, block=10)
    assert {r["component"] for r in components(edges).collect()} == {0}
    assert compared.value < 3 * 400


def word_sets(text):
    own = (text or "").encode().lower().split()
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def near_rows(docs, percent):
    sets = dict(enumerate(word_sets(t) for _, t in docs))
    ok = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    roots = reachable(list(sets), ok)
    return sorted((i, len(sets[n]), min(docs[m][0] for m in roots if roots[m] == roots[n])) for n, (i, _) in enumerate(docs))


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_all_pairs(spark, percent):
    """Chains of edited copies, whose similarities lie on both sides of the threshold."""
    rng = random.Random(percent)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(400))
    docs = []
    for family in range(12):
        texts = [[word() for _ in range(rng.choice([30, 80, 150]))]]
        for _ in range(25):
            copy = list(rng.choice(texts))
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
        docs += [(0, " ".join(t)) for t in texts]
    rng.shuffle(docs)
    docs = [(i, t) for i, (_, t) in enumerate(docs)]
    rows = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), percent / 100).collect()
    assert sorted((r["id"], r["n_shingles"], r["component"]) for r in rows) == near_rows(docs, percent)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS)
    found = {r["id"]: (r["n_shingles"], r["component"]) for r in rows}
    assert found[1] == (5, 1) and found[2] == (5, 1) and found[3] == (0, 3) and found[4] == (0, 4)
    assert found[8] == (1, 8) and found[9] == (1, 9)
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def test_signature_estimates_similarity():
    a, b = (shingle_set(" ".join(map(str, r))) for r in (range(1000), range(200, 1200)))
    same = (signature(a, 400) == signature(b, 400)).mean()
    assert abs(same - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.08


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((25, 32))
    table = [(c + rng.standard_normal(32) * rng.choice([0.05, 0.12, 0.2])).tolist() for c in centres for _ in range(20)]
    table += [table[0]] * 600 + [[2 * x for x in table[1]]]
    # Made-up faults: no vector, no direction, missing and infinite parts.
    table += [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [float("nan")] * 32, [1.0, 2.0], [1.0, 2.0]]
    bad = set(range(len(table) - 8, len(table) - 2))
    unit = np.array([np.zeros(32) if i in bad or len(v) != 32 else np.array(v) / np.linalg.norm(v) for i, v in enumerate(table)])
    linked = unit @ unit.T >= 0.95
    linked[-1, -2] = linked[-2, -1] = True
    np.fill_diagonal(linked, False)
    roots = reachable(range(len(table)), lambda a, b: linked[a, b])
    got = embedding_links(spark.createDataFrame(list(enumerate(table)), "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got)) == [(i, int(linked[i].sum()), roots[i]) for i in range(len(table))]
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, node int")
    assert embedding_links(none).count() == 0


def test_one_row_of_each_group_stays(spark, odd_docs):
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # The fox stays once, and every text without words; repeated rows go.
    assert sorted(((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in kept.collect()), key=str) == sorted(
        {(i is None, i or 0, t) for i, t in ODD_TEXTS if i != 2}, key=str)
