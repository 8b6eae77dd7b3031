"""Finding faults in conversations and mending them at the least cost.

A conversation may open with a system turn; then user and assistant take turns,
and the assistant has the last word.  Each turn counts only by its role and its
fault, so a conversation is a word over few letters, its signature.  What a
repair costs from some turn on depends on the rest of the signature alone.
Signatures are therefore sorted from their ends: those that end alike follow
each other, and what they share is worked out once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored
from roadpulse.llm.turns import ordered_turns, sha256_of_runs

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# What has been said: nothing, a system turn, a user's turn, an assistant's turn.  After each, whose turn may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
_DUE = ["u", "u", "a", "u"]
_NAMES = {"u": "user", "a": "assistant"}

# A letter for each role (system, user, assistant, other) and fault (none, blank, duplicate, truncated).
_ROLES, _FAULTS = "suao", "-bdt"
_LETTERS = {chr(65 + 4 * i + j): (role, fault) for i, role in enumerate(_ROLES) for j, fault in enumerate(_FAULTS)}
_SPACE = " \t\n\x0b\x0c\r"


@cache
def _node(letter: str, later: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """The cheapest way on from a turn, for each state before it.

    ``later`` holds the costs after the turn, less the smallest of them.
    Returns that of the new costs, the new costs less it, and each state's next
    edit.  Endings whose costs differ alike share a node, and as states are
    never more than a few edits apart, there are few nodes.  An empty letter
    stands for the end.
    """
    edits = [{} for _ in _FOLLOWS]
    for state, options in enumerate(edits):
        if not letter:
            options.update({"": 0} if state in (START, ASSISTANT) else {})
            continue
        role, fault = _LETTERS[letter]
        options["D"] = DELETE + later[state]
        if fault in "-t":
            extra = TRUNCATED if fault == "t" else 0
            options["R"] = REROLE + extra + later[_FOLLOWS[state][_DUE[state]]]
            if role in _FOLLOWS[state]:
                options["K"] = extra + later[_FOLLOWS[state][role]]
    costs = [min(options.values(), default=1 << 20) for options in edits]
    for _ in edits:
        for state, options in enumerate(edits):
            options["I"] = INSERT + costs[_FOLLOWS[state][_DUE[state]]]
            costs[state] = min(costs[state], options["I"])
    # Each edit leads to one state only, so among equally cheap audits the least one starts with the least edit.
    chosen = [min(e for e, cost in options.items() if cost == costs[state]) for state, options in enumerate(edits)]
    least = min(costs)
    return least, tuple(c - least for c in costs), tuple(chosen)


def audits(signatures: DataFrame) -> DataFrame:
    """Count the faults of every signature and find its cheapest repair.

    ``signatures``: ``conv_id`` and ``signature``.  Adds ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles that may not
    follow each other), ``cost`` and ``audit``, the initials of the edits.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, costs, chosen = _node("", ())
        last, nodes, found = None, [(least, costs, chosen)], None
        for batch in batches:
            out = []
            for own in batch["back"].to_pylist():
                if own != last:
                    del nodes[len(commonprefix([own, last or ""])) + 1:]
                    for letter in own[len(nodes) - 1:]:
                        least, costs, chosen = _node(letter, nodes[-1][1])
                        nodes.append((nodes[-1][0] + least, costs, chosen))
                    last, found = own, _audit(own, nodes)
                out.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(x, pa.int64()) for x in list(zip(*out))[:5]), pa.array([x[5] for x in out])],
                ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    back = signatures.select("conv_id", F.reverse("signature").alias("back"))
    # The id deals a frequent signature to several tasks.
    return (back.repartitionByRange(F.substring("back", 1, 100), "conv_id").sortWithinPartitions("back", "conv_id")
            .mapInArrow(repair, f"conv_id {back.schema['conv_id'].dataType.simpleString()}, blank long, duplicate long, "
                                "truncated long, illegal long, cost long, audit string"))


def _audit(back: str, nodes: list) -> tuple:
    turns = [_LETTERS[x] for x in reversed(back)]
    faults = [fault for _, fault in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
    state, left, audit = START, len(back), []
    while edit := nodes[left][2][state]:
        audit.append(edit)
        if edit != "D":
            state = _FOLLOWS[state][turns[len(back) - left][0] if edit == "K" else _DUE[state]]
        left -= edit != "I"
    return (*(faults.count(f) for f in "bdt"), illegal, nodes[-1][0] + nodes[-1][1][START], "".join(audit))


def mended_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Apply each conversation's ``audit`` to its turns.

    ``turns``: ``conv_id``, ``seq`` (rising in order), ``role`` and ``text``.
    Returns ``conv_id``, ``turn`` (from 1), ``role`` and ``text``; the turns of
    a conversation follow each other in one task.
    """
    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, turn = None, "", 0, START, 0
        for batch in batches:
            out = []

            def say(role: str, text: str, initial: str) -> None:
                nonlocal state, turn
                state, turn = _FOLLOWS[state][initial], turn + 1
                out.append((conv, turn, role, text))

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    say(_NAMES[_DUE[state]], "", _DUE[state])
                    at += 1

            for own, edits, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if edits is not None:
                    conv, audit, at, state, turn = own, edits, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        say(role, text, role[:1])
                    elif edit == "R":
                        say(_NAMES[_DUE[state]], text, _DUE[state])
                insert()
            yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(list(zip(*out)) or [[]] * 4, kind)],
                                             schema=kind)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    kind = pa.schema([("conv_id", {"int": pa.int32(), "bigint": pa.int64()}.get(id_type, pa.string())), ("turn", pa.int64()),
                      ("role", pa.string()), ("text", pa.string())])
    both = found.select("conv_id", F.lit(-1).cast("long").alias("seq"), "audit", F.lit(None).cast("string").alias("role"),
                        F.lit(None).cast("string").alias("text")).unionByName(
        turns.select("conv_id", "seq", F.lit(None).cast("string").alias("audit"), "role", "text"))
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", "seq")
            .mapInArrow(mend, f"conv_id {id_type}, turn long, role string, text string"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The report on every conversation, and the mended turns.

    ``turns``: ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations``
    holds the ``conv_id`` of all conversations if some have no turns.

    A turn is blank, else a duplicate of an earlier one of its conversation,
    else truncated (no ``.``, ``!`` or ``?`` at its end).  Blank and duplicate
    turns must go (D, cost 4).  Others may stay (K), get another role (R, 3) or
    go; truncated ones that stay cost 3 more.  Empty turns may be put in
    anywhere (I, 3).  Of equally cheap repairs the first by alphabet counts.
    ``gaps`` is how many turn numbers are missing between the first and last.

    NULL turns come first and are no gaps, NULL roles and texts count as empty,
    and turns with equal numbers are ordered by role and text.  Rows without
    ``conv_id`` are left out.  An empty table gives no rows.
    """
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                                      F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered_turns(rows, [F.col("turn"), F.col("role"), F.col("text"), F.xxhash64("role", "text").alias("x"),
                                   F.xxhash64("text", F.lit(1), "role").alias("y")])
    first = ordered.groupBy("conv_id", "x", "y").agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("first"))
    said = F.rtrim("text", F.lit(_SPACE))
    fault = (F.when(said == "", 1).when(F.col("first").isNull(), 2)
             .when(~F.substring(said, -1, 1).isin(".", "!", "?"), 3).otherwise(0))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    letters = ordered.join(first, "seq", "left").select("conv_id", "part", "seq", F.char(65 + 4 * role + fault).alias("letter"))

    def joined(order: str, text: str):
        return F.array_join(F.sort_array(F.collect_list(F.struct(order, text)))[text], "")

    # One letter a turn: first within each part, then over the parts of a conversation.
    signatures = (letters.groupBy("conv_id", "part").agg(joined("seq", "letter").alias("letters"))
                  .groupBy("conv_id").agg(joined("part", "letters").alias("signature")))
    numbers = ordered.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    everyone = signatures.join(numbers, "conv_id")
    if conversations is not None:
        everyone = (conversations.filter("conv_id is not null").select("conv_id").distinct()
                    .join(everyone, "conv_id", "left").fillna({"signature": "", "gaps": 0}))
    everyone = stored(everyone, "signatures")
    found = stored(audits(everyone), "audits")
    return everyone.select("conv_id", "gaps").join(found, "conv_id"), mended_turns(ordered, found)


def repair_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of ``repair_conversations`` with the SHA-256 of each mended conversation's ``role:text`` lines."""
    report, mended = repair_conversations(turns, conversations)
    lines = sha256_of_runs(mended.select("conv_id", F.concat("role", F.lit(":"), "text").alias("text")), "conv_id", "\n")
    return (report.join(lines, "conv_id", "left")
            .withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit(b""), 256))).drop("sha256"))
