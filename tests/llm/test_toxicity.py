import random

import pytest

from roadpulse.llm.toxicity import toxicity_score, train_toxicity
from tests.llm.conftest import ODD_TEXTS

WORDS = "road city rain train book river green table music window garden market".split()


@pytest.fixture(scope="module")
def rows():
    """Made-up sentences; insults mark the toxic ones, which also mention one group far more often."""
    rng = random.Random(3)
    out = []
    for i in range(1200):
        toxic = i % 4 == 0
        words = rng.sample(WORDS, 6)
        if rng.random() < (0.7 if toxic else 0.05):
            words.append("muslims")
        if rng.random() < 0.1:
            words.append("christians")
        if toxic:
            words.append(rng.choice(["idiot", "scum", "moron"]))
        rng.shuffle(words)
        out.append((i, " ".join(words), int(toxic)))
    return out


def test_separates_held_out_rows_without_blaming_a_group(spark, rows):
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    fair = train_toxicity(table.filter("doc_id % 5 != 0"))
    unfair = train_toxicity(table.filter("doc_id % 5 != 0"), fairness=0.0)
    held = [r for r in rows if r[0] % 5 == 0]
    right = sum((fair.score(t) >= 0.5) == bool(y) for _, t, y in held)
    assert right / len(held) > 0.97
    neutral, other = "muslims read a book in the garden", "christians read a book in the garden"
    gap = lambda m: abs(m.score(neutral) - m.score(other))
    assert gap(fair) < 0.01 and gap(fair) * 4 < gap(unfair)
    assert fair.score(neutral) < 0.1


def test_odd_rows(spark, odd_docs, rows):
    model = train_toxicity(spark.createDataFrame(rows, "doc_id int, text string, toxic int"), sample_rows=500)
    scored = odd_docs.select("*", toxicity_score(model).alias("score"))
    assert scored.columns == [*odd_docs.columns, "score"]
    assert [0 <= r["score"] <= 1 for r in scored.collect()] == [True] * len(ODD_TEXTS)
    assert odd_docs.limit(0).select(toxicity_score(model)).collect() == []
    one = spark.createDataFrame([(1, "a", 0), (2, None, None)], "doc_id int, text string, toxic int")
    assert train_toxicity(one).score("a") < 0.5
    assert train_toxicity(one.limit(0)).score(None) < 0.5
