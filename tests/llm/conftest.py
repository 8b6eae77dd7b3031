import os

import pytest

from tests.conftest import spark

#: Rows made up for the tests: NULL, empty, blank, repeated and very long texts, other scripts, repeated and NULL ids.
ODD_TEXTS = [
    (1, "The quick brown fox jumps over the lazy dog."), (2, "The quick brown fox jumps over the lazy dog."),
    (2, "The quick brown fox jumps over the lazy dog."), (3, None), (4, ""), (5, "   \n\t "), (None, "no id here"),
    (None, None), (6, "a\0b  c \n d"), (7, "Ünïcödé – 漢字 かな \U0001f600 İstanbul  end "), (8, "word " * 30000),
    (9, "x" * 50000), (-4, "negative id"), (10, "tabs\tand\r\nlines\x0b\x0c \x1c \x85 　 mixed"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows with columns whose names clash with those that operators add."""
    rows = [(i, t, "x", 0, None) for i, t in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, size int, shard string")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
