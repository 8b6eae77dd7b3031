"""Passages of benchmark texts in a corpus, found with a positional inverted index.

A passage is a window of consecutive words of one benchmark item.  The index
holds postings (document, position) of the benchmark's rarest words only.
Where two rare words of a window stand in a document at the right distance,
the other words around them are compared in place.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table, stored


#: Runs of ASCII letters and digits and of any other characters beyond ASCII.
WORD = r"[\p{Alnum}\x{80}-\x{10FFFF}]+"


def text_words(text: str) -> Column:
    """The words of a text as they stand; NULL has none."""
    return F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))


def lowered(word: str | Column) -> Column:
    """A word with A-Z in lower case; the slow ``translate`` sees only words with capitals."""
    word = F.col(word) if isinstance(word, str) else word
    return F.when(F.lower(word) == word, word).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def lowered_words(text: str) -> Column:
    """The words of a text, with A-Z in lower case; NULL has none."""
    return F.transform(text_words(text), lowered)


def rare_anchors(items: DataFrame, frequencies: DataFrame, window: int, changes: int = 0) -> DataFrame:
    """Where each item's windows have their rarest words: two, and one more for each word that may be changed.

    ``items``: ``item`` and ``words``.  Returns ``item`` and ``anchors``, the
    distinct lists of positions.  A window with more than ``changes`` words
    that the corpus lacks cannot occur and has no list.
    """
    terms = (items.select("item", F.posexplode("words").alias("at", "term")).join(frequencies, "term", "left")
             .groupBy("item").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"))))
                                  .alias("terms")))
    pairs = terms.selectExpr("item", f"""
        transform(sequence(0, greatest(size(terms) - {window}, 0)),
                  first -> slice(array_sort(transform(slice(terms, first + 1, {window}), t -> struct(t.n, t.at))),
                                 1, {changes + 2}))
        as pairs""")
    return pairs.selectExpr("item", f"""
        array_distinct(transform(filter(pairs, p -> get(p, {changes}).n > 0),
                                 p -> transform(p, t -> t.at))) as anchors""")


def once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once, as an argument of a lambda."""
    return F.get(F.transform(F.array(value), use), 0)


def closest_span(wanted: Column, own: Column, changes: int) -> Column:
    """The part of ``own`` with the fewest words replaced, inserted or left out: ``changed``, ``off``, ``start``, ``size``.

    Of equally close parts, the one whose length is nearest to that of
    ``wanted`` counts.  Each word becomes one character, its place in
    ``wanted``, so that an edit distance between texts counts words.
    """
    def coded(words: Column) -> Column:
        return F.array_join(F.transform(words, lambda w: F.char(F.array_position(wanted, w) + 32)), "")

    def spans(texts: Column) -> Column:
        n, all_own = F.size(wanted), F.size(own)
        sizes = F.sequence(F.greatest(n - changes, F.lit(1)), F.least(n + changes, all_own))
        return F.array_min(F.flatten(F.transform(sizes, lambda size: F.transform(
            F.sequence(F.lit(0), all_own - size), lambda start: F.struct(
                F.levenshtein(texts["wanted"], F.substring(texts["own"], start + 1, size)).alias("changed"),
                F.abs(size - n).alias("off"), start.alias("start"), size.alias("size"))))))

    return once(F.struct(coded(wanted).alias("wanted"), coded(own).alias("own")), spans)


def near_spans(own: Column, places: Column, window: int, near: int) -> Column:
    """Where windows occur in a document with some words changed, but at least ``near`` kept.

    ``places``: item name, its words, and the first of the neighbouring shifts
    at which rare words were found.  Where spans of one window overlap, the
    closer one counts, and none beside an unchanged one.
    """
    changes = window - near

    def at_window(place: Column, first: Column) -> Column:
        begin = F.greatest(place["shift"] + first - changes, F.lit(0)).cast("int")
        end = (place["shift"] + first + 3 * changes + 2).cast("int")

        def compared(texts: Column) -> Column:
            wanted, around = texts["wanted"], texts["around"]
            shared = F.size(F.filter(wanted, lambda w: F.array_contains(around, w)))
            return F.when(shared >= near, once(closest_span(wanted, around, changes), lambda c: F.struct(
                place["name"].alias("item"), wanted.alias("wanted"), (begin + c["start"]).alias("start"),
                (begin + c["start"] + c["size"]).alias("end"), c["changed"].alias("changed"), c["off"].alias("off"))))

        wanted = F.slice(place["words"], first + 1, window)
        around = F.slice(own, begin + 1, F.greatest(end + F.size(wanted) - begin, F.lit(0)))
        return once(F.struct(wanted.alias("wanted"), around.alias("around")), compared)

    found = F.flatten(F.transform(places, lambda place: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(place["words"]) - window, F.lit(0))), lambda first: at_window(place, first))))
    close = F.array_sort(F.array_distinct(F.filter(found, lambda f: f["changed"] <= F.size(f["wanted"]) - near)))

    def keep_closer(kept: Column, span: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        apart = (F.size(kept) == 0) | (last["item"] != span["item"]) | (last["wanted"] != span["wanted"]) | (
            last["end"] <= span["start"])
        closer = F.struct(span["changed"], span["off"]) < F.struct(last["changed"], last["off"])
        return (F.when(apart, F.concat(kept, F.array(span)))
                .when(closer, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(span))).otherwise(kept))

    kept = once(close, lambda spans: F.aggregate(spans, F.slice(spans, 1, 0), keep_closer))
    return F.array_sort(F.array_distinct(F.transform(
        F.filter(kept, lambda k: k["changed"] > 0), lambda k: F.struct(k["item"], k["start"], k["end"]))))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, near: int | None = 8,
                      id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                      row_col: str | None = None) -> DataFrame:
    """Find every occurrence of every benchmark window in every document.

    Returns one row for each document row: its id, ``n_words``, ``matches``
    (item id as text, first word, end exclusive; for each occurring window) and
    ``near_matches`` (the same for windows that occur with up to ``window`` less
    ``near`` words replaced, inserted or left out; without ``near`` they are not
    searched and have no column; ``window`` can have 200 words then).  An item with fewer words than
    ``window`` is one window; one without words has none.  NULL texts have no
    words, a NULL item id counts as empty text, and texts that share an item id
    are matched one by one.  With ``row_col``, the whole input row comes along in
    that column.  Repeated rows and ids each
    keep their own row.  Empty tables give no rows or no matches.
    """
    if near is not None and window > 200:
        raise ValueError("near matches need a window of at most 200 words")
    items = stored(benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"),
                                    lowered_words(text_col).alias("words"))
                   .filter(F.size("words") > 0).distinct()
                   .withColumn("item", F.xxhash64("name", "words")), "benchmark-items")
    terms = stored(items.select(F.explode("words").alias("term")).distinct(), "benchmark-terms")
    frequencies = stored(docs.select(F.explode(text_words(text_col)).alias("term"))
                         .withColumn("term", lowered("term")).join(terms, "term")
                         .groupBy("term").agg(F.count("*").alias("n")), "term-frequencies")
    anchors = stored(rare_anchors(items, frequencies, window), "anchors")
    anchored = anchors
    if near is not None:
        changes = max(window - near, 0)
        near_anchors = stored(rare_anchors(items, frequencies, window, changes), "near-anchors")
        anchored = anchors.union(near_anchors)
    places = stored(items.join(anchored.select("item", F.explode("anchors").alias("pair")), "item")
                    .select("item", "words", F.explode("pair").alias("at"))
                    .selectExpr("item", "at", "words[at] as term").distinct(), "anchor-places")

    # The index: where the rare words stand, by document row.
    postings = stored(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                    F.posexplode(text_words(text_col)).alias("position", "term")).withColumn("term", lowered("term"))
        .join(places.select("term").distinct(), "term"), "postings")
    aligned = (postings.join(places, "term")
               .groupBy("id", "text_hash", "item", (F.col("position") - F.col("at")).alias("shift"))
               .agg(F.collect_set("at").alias("found")))
    places_to_compare = (
        aligned.join(anchors, "item")
        .filter("exists(anchors, pair -> forall(pair, a -> array_contains(found, a)))")
        .join(items, "item").groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("name", "shift", F.col("words").alias("wanted"), "anchors")).alias("places")))

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("body"), *([F.struct(*docs.columns).alias("whole")] if row_col else []))
    both = rows.alias("d").join(places_to_compare.alias("p"), F.col("d.id").eqNullSafe(F.col("p.id"))
                                & (F.col("d.text_hash") == F.col("p.text_hash")), "left")
    if near is not None:
        # Neighbouring shifts share a group, as words behind an inserted or left-out one are shifted.
        width = changes + 1
        near_places = (
            postings.join(places, "term").withColumn("own", F.expr(f"floor((position - at) / {width})"))
            .withColumn("group", F.explode(F.expr("array(own, own - 1)")))
            .groupBy("id", "text_hash", "item", "group").agg(F.collect_set("at").alias("found"))
            .join(near_anchors, "item")
            .filter(f"exists(anchors, places -> size(array_intersect(places, found)) >= {min(2, near)})")
            .join(items, "item").groupBy("id", "text_hash")
            .agg(F.collect_set(F.struct("name", "words", (F.col("group") * width).alias("shift"))).alias("near_places")))
        both = both.join(near_places.alias("n"), F.col("d.id").eqNullSafe(F.col("n.id"))
                         & (F.col("d.text_hash") == F.col("n.text_hash")), "left")

        none = F.array().cast("array<struct<item: string, start: int, end: int>>")
        both = both.withColumn("near_matches", F.when(F.col("near_places").isNotNull(), once(
            lowered_words("body"), lambda own: near_spans(own, F.col("near_places"), window, near))).otherwise(none))
    extra = [*(["near_matches"] if near is not None else []), *(["whole"] if row_col else [])]

    # As a lambda's argument, the words of a document are made once, not for every comparison.
    compared = both.select("d.id", F.coalesce(F.regexp_count("body", F.lit(WORD)), F.lit(0)).alias("n_words"), "places",
                           lowered_words("body").alias("words"),
                           *extra).selectExpr(
        "id", "n_words", *extra, f"""
        flatten(transform(if(places is null, cast(array() as array<array<string>>), array(words)),
                          own -> flatten(transform(places, p -> transform(
            sequence(0, greatest(size(p.wanted) - {window}, 0)),
            first -> struct(p.name as item, p.shift + first as start,
                            p.shift + least(first + {window}, size(p.wanted)) as end,
                            size(filter(sequence(first, least(first + {window}, size(p.wanted)) - 1),
                                        i -> get(own, p.shift + i) = p.wanted[i])) as same)))))) as windows""")
    return compared.selectExpr(
        f"id as `{id_col}`", "cast(n_words as long) as n_words",
        "transform(filter(windows, w -> w.same = w.end - w.start), w -> struct(w.item, w.start, w.end)) as matches",
        *(["near_matches"] if near is not None else []),
        *([f"whole as `{row_col}`"] if row_col else []))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Keep the rows in which no benchmark window occurs, with their columns as they are."""
    found = benchmark_matches(docs, benchmark, near=None, row_col="kept_row", **options)
    return found.filter(F.size("matches") == 0).select("kept_row.*")


#: Words inside any of the spans, counted once: spans in order, each from where the last one ended.
COVERED = """aggregate(array_sort(transform(matches, m -> struct(m.start, m.end))),
    struct(cast(0 as long) as total, 0 as reached),
    (a, m) -> struct(a.total + greatest(m.end - greatest(m.start, a.reached), 0) as total,
                     greatest(a.reached, m.end) as reached), a -> a.total)"""


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = benchmark_matches(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"), near=None)
    return found.selectExpr("doc_id", "n_words", f"{COVERED} as n_hit",
                            "array_sort(array_distinct(transform(matches, m -> m.item))) as items").selectExpr(
        "doc_id", "n_words", "n_hit", "cast(size(items) as long) as n_items",
        "sha2(array_join(items, ','), 256) as items_sha256", "n_hit > 0 as contaminated")
