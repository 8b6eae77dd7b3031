"""A toxicity classifier that is indifferent to which group a text mentions.

The model is a logistic regression on which words occur.  Training adds, for
each labelled text that mentions a group, a copy in which every identity term
is swapped for another of its kind, and penalises any difference between the
two scores.  A group's name then carries no weight of its own, however often
it occurs in toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table, stored

#: Identity terms by kind; each is swapped for the next of its own row.
IDENTITY_TERMS = [
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["black", "white", "asian", "latino", "arab"],
    ["woman", "man"], ["women", "men"], ["girl", "boy"], ["she", "he"], ["her", "his"],
    ["gay", "straight", "lesbian", "bisexual"], ["transgender", "cisgender"],
    ["immigrant", "native"], ["immigrants", "natives"], ["disabled", "able"], ["old", "young"],
    ["mujer", "hombre"], ["mujeres", "hombres"], ["musulmán", "cristiano", "judío"],
    ["femme", "homme"], ["femmes", "hommes"], ["musulman", "chrétien", "juif"],
    ["frau", "mann"], ["frauen", "männer"], ["moslem", "christ", "jude"],
]
SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}

_WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[str]:
    """The lower-case words of a text, taken from all of it, and the stems of longer ones.

    A stem is a word's first five letters and a tilde; it stands for every
    ending.  Identity terms have none, so swapping one changes that word only.
    """
    found = set(_WORD.findall(text.lower())) if text else set()
    return found | {w[:5] + "~" for w in found if len(w) > 5 and w not in SWAPS}


@dataclass
class ToxicityModel:
    """Word weights and an intercept; a score is the probability of the label."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & distinct_words(text)
        total = self.intercept + sum(self.weights[w] for w in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit(rows: list[tuple[list[int], int]], n_terms: int, swapped: list[tuple[list[int], list[int]]],
        fairness: float = 10.0, ridge: float = 0.2, steps: int = 25) -> tuple[np.ndarray, float]:
    """Fit weights and intercept by Newton steps, each solved by conjugate gradients.

    ``rows``: terms present and label.  ``swapped``: terms present in a text
    and in its counterfactual.  The loss is the summed log loss, plus half of
    ``ridge`` x the squared weights, plus half of ``fairness`` x the squared
    differences between the log odds of text and counterfactual.
    """
    y = np.array([label for _, label in rows], float)
    at = np.repeat(np.arange(len(rows)), [len(t) for t, _ in rows])
    term = np.fromiter((i for t, _ in rows for i in t), np.int64)
    pair = np.repeat(np.arange(len(swapped)), [len(a) + len(b) for a, b in swapped])
    pair_term = np.fromiter((i for a, b in swapped for i in [*a, *b]), np.int64)
    sign = np.fromiter((s for a, b in swapped for s in [1.0] * len(a) + [-1.0] * len(b)), float)

    def odds(w: np.ndarray) -> np.ndarray:
        return w[-1] + np.bincount(at, w[term], len(y))

    def penalty(w: np.ndarray) -> np.ndarray:
        """The slope of the two penalties, which is linear in the weights."""
        slope = np.append(ridge * w[:-1], 0.0)
        if swapped:
            gap = np.bincount(pair, sign * w[pair_term], len(swapped))
            slope[:-1] += fairness * np.bincount(pair_term, sign * gap[pair], n_terms)
        return slope

    def back(per_row: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(term, per_row[at], n_terms), per_row.sum())

    def loss(w: np.ndarray) -> float:
        z = odds(w)
        return float(np.logaddexp(0, z).sum() - y @ z + w @ penalty(w) / 2)

    w = np.zeros(n_terms + 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(odds(w), -500, 500)))
        rest = -(back(p - y) + penalty(w))
        step, way, size = np.zeros_like(w), rest.copy(), rest @ rest
        if size < 1e-8:
            break
        for _ in range(100):
            bent = back(p * (1 - p) * odds(way)) + penalty(way) + 1e-9 * way
            length = size / (way @ bent)
            step, rest = step + length * way, rest - length * bent
            size, before = rest @ rest, size
            if size < 1e-10:
                break
            way = rest + size / before * way
        scale, now = 1.0, loss(w)
        while scale > 1e-6 and loss(w + scale * step) > now:
            scale /= 2
        w = w + scale * step
    return w[:-1], float(w[-1])


def _smallest(rows: DataFrame, by: list[str], n: int) -> DataFrame:
    """The rows up to the ``n``-th smallest value of ``by``.  Nothing but that value is brought together."""
    value = F.struct(*by)
    last = rows.select(value.alias("value")).orderBy("value").limit(n).agg(F.max("value")).first()[0]
    return rows.limit(0) if last is None else rows.filter(value <= F.struct(*map(F.lit, last)))


def train_toxicity(labelled: DataFrame, sample_rows: int = 20_000, max_terms: int = 2_000, min_texts: int = 5,
                   fairness: float = 10.0, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> ToxicityModel:
    """Learn which words mark toxic texts from at most ``sample_rows`` labelled ones.

    The sample is the rows with the smallest hash of their id, then of their
    text, so it is the same at every run; repeated rows count once.  The model
    keeps the ``max_terms`` words that separate the labels best among those in
    at least ``min_texts`` texts, and the identity terms that occur.  Rows without a label are left out.  With no
    rows, or one label only, the model scores every text alike.
    """
    rows = labelled.filter(F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("order"))
    # By id alone first, which reads no texts; the rest only matters where many rows share an id.
    near = stored(_smallest(rows, ["order"], sample_rows).withColumn("tie", F.xxhash64("text", "label")), "labelled-texts")
    sample = _smallest(near, ["order", "tie"], sample_rows).dropDuplicates(["order", "tie"])

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(distinct_words(t)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(found, pa.list_(pa.string()))],
                                             ["label", "words"])

    texts = stored(sample.select("label", "text").mapInArrow(present, "label int, words array<string>"),
                   "labelled-words")
    totals = dict(texts.groupBy("label").count().collect())
    if set(totals) != {0, 1}:
        return ToxicityModel({}, 500.0 if totals.get(1) else -500.0)
    counts = texts.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts"))
    share = totals[1] / (totals[0] + totals[1])
    spread = F.abs(F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * share * (1 - share))
    chosen = [r["word"] for r in counts.filter(F.col("texts") >= min_texts)
              .orderBy(spread.desc(), "word").limit(max_terms).collect()]
    known = set(chosen)
    terms = chosen + [t for t in SWAPS if t not in known]
    number = {t: i for i, t in enumerate(terms)}
    wanted = F.array(*[F.lit(t) for t in terms])
    fitted, swapped = [], []
    for label, found in texts.select("label", F.array_intersect("words", wanted)).toLocalIterator():
        own = sorted(number[t] for t in found)
        fitted.append((own, label))
        if any(t in SWAPS for t in found):
            swapped.append((own, sorted({number[SWAPS.get(t, t)] for t in found})))
    weights, intercept = fit(fitted, len(terms), swapped, fairness)
    return ToxicityModel({t: float(w) for t, w in zip(terms, weights) if w}, float(intercept))


def toxicity_score(model: ToxicityModel, text: str = "text") -> Column:
    """Each text's score, from 0 to 1; NULL and empty texts get that of no words."""
    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score).astype(float)

    return score(text)


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their labels, without the fifth that is held out for testing."""
    labels = labels.select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(labels.filter(~held_out("doc_id")), "doc_id")


def held_out(id_col: str) -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with a model that never saw the held-out fifth."""
    docs = read_table(spark, tables, "documents")
    model = train_toxicity(labelled_documents(docs, read_table(spark, tables, "labels")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
