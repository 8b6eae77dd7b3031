import re
from collections import defaultdict
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from roadpulse.llm.turn_repair import repair_digests

SPACE = r"[^\x20\x09-\x0D]"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        visible = re.findall(SPACE, text)
        out.append("b" if not visible else "d" if (role, text) in seen else "t" if visible[-1] not in ".!?" else "-")
        seen.add((role, text))
    return out


def cheapest(rows, marks):
    """The cheapest repair by trying every series of edits, cheaper ones first."""
    best = None
    edits_of = [("D",) if m in "bd" else ("D", "K", "R") for m in marks]
    for edits in product(*edits_of):
        for gaps in product(range(3), repeat=len(rows) + 1):
            if sum(gaps) > 3:
                continue
            audit, free, cost = "", [], 3 * sum(gaps)
            for i in range(len(rows) + 1):
                audit += "I" * gaps[i]
                free += [None] * gaps[i]
                if i < len(rows):
                    audit += edits[i]
                    cost += {"D": 4, "K": 0, "R": 3}[edits[i]] + (3 if marks[i] == "t" and edits[i] != "D" else 0)
                    if edits[i] != "D":
                        free.append((rows[i] if edits[i] == "K" else (None, rows[i][1])))
            if best and (cost, audit) >= best[:2]:
                continue
            system = bool(free) and free[0] is not None and (free[0][0] or "")[:1] == "s"
            wanted = ["user", "assistant"] * len(free)
            said = free[:1] if system else []
            for role, item in zip(wanted, free[system:]):
                role = item[0] if item and item[0] is not None else role
                said.append((role, item[1] if item else ""))
            initials = "".join(r[:1] or "?" for r, _ in said)
            if re.fullmatch("(s?(ua)+)?", initials):
                best = cost, audit, said
    return best


def plain_report(turns, everyone):
    convs = defaultdict(list, {c: [] for c in everyone})
    for c, turn, role, text in turns:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for c, rows in convs.items():
        rows.sort()
        numbers = {r[1] for r in rows if r[0]}
        said = [r[2:] for r in rows]
        marks = faults(said)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        cost, audit, mended = cheapest(said, marks)
        digest = sha256("\n".join(f"{r}:{t}" for r, t in mended).encode()).hexdigest()
        out[c] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(marks.count, "bdt"), illegal, cost,
                  audit, digest)
    return out


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_equals_trying_all_repairs(spark, coalesce):
    # Chat turns made up for the test, with faults of every kind, NULLs, odd roles and equal turn numbers.
    random = Random(3)
    texts = ["Yes.", "No!", "Why?  \n", "Cut off", " \t", "", "Well. ", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "u"]
    turns = [(c, random.choice([t, t, t, t + 3, None]), random.choice(roles), random.choice(texts) if random.random() < 0.6 else f"{t}.")
             for c in range(60) for t in range(c % 5)] + [(None, 1, "user", "x.")]
    everyone = set(range(60)) | {99}
    df = spark.createDataFrame([(*t, "x", 1) for t in turns], "conv_id long, turn long, role string, text string, seq string, part int")
    ids = spark.createDataFrame([(c,) for c in everyone], "conv_id long")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        rows = repair_digests(df, ids).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(rows) == len(everyone)
    wanted = plain_report(turns, everyone)
    assert {r["conv_id"]: tuple(r[1:]) for r in rows} == wanted


def test_long_conversation_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    turns = [(1, t, "assistant" if t % 2 else "user", f"{t}.") for t in range(4001)]
    (row,) = repair_digests(spark.createDataFrame(turns, schema).repartition(5)).collect()
    assert (row["cost"], row["audit"], row["gaps"]) == (3, "K" * 4001 + "I", 0)
    assert repair_digests(spark.createDataFrame([], schema)).count() == 0
