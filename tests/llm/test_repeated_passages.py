import random

import pytest

from roadpulse.llm.repeated_passages import without_repeated_passages
from tests.llm.conftest import ODD_TEXTS


def by_scanning(docs, window):
    """In order of id, remember every window seen."""
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0)):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if (own := tuple(words[i:i + window])) in seen:
                gone.update(range(i, i + window))
            seen.add(own)
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize(("window", "block_chars", "lists"), [(6, 300, 3), (5, 2000, 1), (20, 8 << 20, 8)])
def test_equals_scanning(spark, window, block_chars, lists):
    rng = random.Random(window)
    passages = [[rng.choice("abcdefgh") for _ in range(rng.randrange(window, 4 * window))] for _ in range(6)]
    docs = []
    for i in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += [rng.choice("abcdefghijklmnop") + str(rng.randrange(9)) for _ in range(rng.randrange(12))]
            passage = rng.choice(passages)
            words += passage[rng.randrange(4):len(passage) - rng.randrange(4)]
        docs.append((i * 7 % 150, " ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    rows = without_repeated_passages(frame, window, block_chars=block_chars, lists=lists).collect()
    assert sorted(map(tuple, rows), key=str) == by_scanning(docs, window)


def test_odd_rows(spark, odd_docs):
    rows = without_repeated_passages(odd_docs, window=9).collect()
    assert sorted(map(tuple, rows), key=str) == by_scanning(ODD_TEXTS, 9)
    assert without_repeated_passages(odd_docs.limit(0)).count() == 0
