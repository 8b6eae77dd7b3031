"""Prepares a corpus for training a language model.

Each stage takes what the one before it kept.  Toxic documents go, then all but
one of near-duplicate documents, then documents with benchmark passages.
Personal data in the rest is replaced by its kind, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.byte_bpe import encode_texts
from roadpulse.llm.decontamination import without_benchmark
from roadpulse.llm.near_duplicates import without_near_duplicates
from roadpulse.llm.personal_data import redact_documents
from roadpulse.llm.tables import read_table, stored
from roadpulse.llm.tokenizers import tokenizer_file
from roadpulse.llm.toxicity import labelled_documents, toxicity_score, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that score below one half."""
    model = train_toxicity(labelled_documents(docs, read_table(spark, tables, "labels")))
    return docs.filter(toxicity_score(model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents without ten consecutive words of a benchmark item."""
    return without_benchmark(docs, read_table(spark, tables, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return redact_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Turn each text into its token ids."""
    return encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", redact_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages in order over the documents of a folder; each one's result is stored."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
