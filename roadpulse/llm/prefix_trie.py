"""The trie of conversation beginnings, and what caching shared beginnings would save."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.subtree_totals import subtree_totals
from roadpulse.llm.tables import stored
from roadpulse.llm.turns import ordered_turns, sha256_of_runs


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: the key (``a``, ``b``) of the turns up to it and that of those before it.

    A key is the exclusive or of two 64-bit hashes of (place, role, text), so
    parts of a long conversation are hashed apart and then put together.
    """
    rows = ordered_turns(turns, [
        F.xxhash64("role", "text").alias("x"), F.xxhash64("text", F.lit(1), "role").alias("y"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")])
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One conversation at most reaches into a part from earlier ones, so these rows are no more than the parts.
    counts = (rows.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
              .select("conv_id", "part", F.sum("n").over(earlier).alias("before")).filter("before is not null"))
    own = Window.partitionBy("conv_id", "part").orderBy("seq")
    depth = F.row_number().over(own) + F.coalesce("before", F.lit(0))
    placed = (rows.join(F.broadcast(counts), ["conv_id", "part"], "left").withColumn("depth", depth)
              .withColumn("x", F.xxhash64("depth", "x", "y")).withColumn("y", F.xxhash64("y", "x", "depth")))
    keys = stored(placed.select("conv_id", "part", "depth", "words", "x", "y",
                                F.bit_xor("x").over(own).alias("a"), F.bit_xor("y").over(own).alias("b")), "prefixes")
    long = counts.select("conv_id").distinct()
    before = (keys.join(F.broadcast(long), "conv_id", "left_semi").groupBy("conv_id", "part")
              .agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
              .select("conv_id", "part", F.bit_xor("x").over(earlier).alias("ax"), F.bit_xor("y").over(earlier).alias("bx"))
              .filter("ax is not null"))
    joined = keys.join(F.broadcast(before), ["conv_id", "part"], "left").fillna(0, ["ax", "bx"])
    return joined.selectExpr("conv_id", "depth", "words", "a ^ ax as a", "b ^ bx as b", "a ^ ax ^ x as up_a",
                             "b ^ bx ^ y as up_b")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``turns``: ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations``
    holds the ``conv_id`` of all conversations if some have no turns.  A node
    is named by its smallest member and its ``depth`` in turns:

    - ``parent_conv_id``, ``n_convs`` (members), ``n_children``;
    - ``n_leaves``: nodes without children at or below it;
    - ``saved_tokens``: the words that need no second reading at or below it if
      every shared turn is read once;
    - ``ends_sha256``: the SHA-256 of the ids of the conversations that end there.

    NULL roles and texts count as empty, and NULL turns come first.  Turns with
    equal numbers are ordered by role and text.  Rows without ``conv_id``
    belong to no conversation and are left out.  An empty table has no nodes.
    """
    rows = turns.filter("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                                      F.coalesce("text", F.lit("")).alias("text"))
    prefixes = stored(_prefixes(rows), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct("depth", "a", "b"), "depth").alias("end"))
    everyone = last.select("conv_id", "end.*")
    if conversations is not None:
        everyone = (conversations.filter("conv_id is not null").select("conv_id").distinct()
                    .join(everyone, "conv_id", "left").fillna(0))
    everyone = stored(everyone, "conversations")

    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").selectExpr(
        "0 as depth", "0L as a", "0L as b", "conv_id", "n_convs", "0L as words", "null as up_a", "null as up_b")
    nodes = stored(prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b")).unionByName(root), "nodes")

    up = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.filter("depth > 0").select(*up).groupBy("depth", "a", "b").agg(F.count("*").alias("n_children"))
    named = stored(nodes.join(children, ["depth", "a", "b"], "left").fillna(0, "n_children"), "nodes")

    # A parent with over a thousandth of all nodes as children is one of at most a thousand, which every task gets.
    many = named.count() / 1000
    parents = named.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"), "n_children")
    on = ["depth", "up_a", "up_b"]
    large = F.broadcast(parents.filter(F.col("n_children") > many).drop("n_children"))
    small = parents.filter(F.col("n_children") <= many).drop("n_children")
    below = named.filter("depth > 0")
    placed = stored(below.join(large, on).unionByName(below.join(large, on, "left_anti").join(small, on))
                    .unionByName(named.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))), "trie")

    name = lambda depth, conv: F.concat_ws("/", depth, conv)
    tree = placed.select(name(F.col("depth"), F.col("conv_id")).alias("node"),
                         F.when(F.col("depth") > 0, name(F.col("depth") - 1, F.col("parent_conv_id"))).alias("parent"),
                         (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])

    # At most 65,536 ids to a row; the rows of a node are then hashed one after another.
    block = F.shiftright("conv_id", 16)
    ids = everyone.groupBy("depth", "a", "b", block.alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text"))
    ends = sha256_of_runs(ids.select(F.concat_ws("/", "depth", "a", "b").alias("key"), "block", "text").repartition("key")
                          .sortWithinPartitions("key", "block"), "key", ",")
    return (placed.withColumn("node", name(F.col("depth"), F.col("conv_id"))).withColumn("key", F.concat_ws("/", "depth", "a", "b"))
            .join(totals, "node").join(ends, "key", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
