import re
from collections import defaultdict
from hashlib import sha256

from roadpulse.llm.prefix_trie import prefix_trie
from roadpulse.llm.subtree_totals import subtree_totals


def plain_trie(turns, everyone):
    """The nodes by one pass over each conversation."""
    convs = {c: [] for c in everyone}
    for c, turn, role, text in turns:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in convs.items():
        own = tuple(t[2:] for t in sorted(own))
        for d in range(len(own) + 1):
            members[own[:d]].append(c)
        ends[own].append(c)
    out = {}
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:-1] == n for m in members if m) for n in below)
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ids = ",".join(map(str, sorted(ends[node])))
        out[min(own), len(node)] = (min(members[node[:-1]]) if node else None, len(own), len(children), leaves, saved,
                                    sha256(ids.encode()).hexdigest())
    return out


def found(df):
    rows = df.collect()
    nodes = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(nodes) == len(rows)
    return nodes


def test_equals_plain_trie(spark):
    # Chat turns made up for the test: shared beginnings, copies, NULLs, equal turns, negative ids, one long conversation.
    turns = [(c, t, "user" if t % 2 else "assistant", f"turn {t} of  topic {c % 3 if t > 2 else c % 2}")
             for c in range(-3, 25) for t in range(c % 6)]
    turns += [(100, t, "user", f"part {t % 7}") for t in range(60)] + [(101, t, "user", f"part {t % 7}") for t in range(45)]
    turns += [(200, None, None, None), (200, 1, "user", ""), (201, None, "", ""), (201, 1, "user", None),
              (202, 3, "user", "b"), (202, 3, "user", "a"), (202, 3, "user", "a"), (None, 1, "user", "nobody"),
              (203, 1, "ab", "c"), (204, 1, "a", "bc"), (1 << 40, 0, "user", "x"), (70000, 0, "user", "x"), (5, 9, "user", "x")]
    everyone = {c for c, *_ in turns if c is not None} | {300, 301}
    df = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, node string, a int")
    ids = spark.createDataFrame([(c,) for c in [*everyone, 300]], "conv_id long")
    # Without merging small parts, long conversations span several of them.
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        nodes = found(prefix_trie(df.repartition(7), ids))
    finally:
        spark.conf.set(merging, before)
    assert nodes == plain_trie(turns, everyone)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_totals_of_a_forest(spark):
    parent = {i: None if i % 50 == 0 else i - 1 if i % 7 else i - i % 50 for i in range(1, 200)}
    total = {i: i for i in parent}
    for i in sorted(parent, reverse=True):
        if parent[i] in total:
            total[parent[i]] += total[i]
    rows = spark.createDataFrame([(i, p if p in parent else None, i) for i, p in parent.items()], "node long, parent long, v long")
    assert {r["node"]: r["v"] for r in subtree_totals(rows, ["v"]).collect()} == total
