"""Token counts that are kept between runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.llm.tokenizers import slices, tokenizer_file, word_encoder
from roadpulse.session import run_folder

CACHE_SCHEMA = "content string, n_tokens long, tokenizer string"


def tokenizer_digest(path: str) -> str:
    """Names a tokenizer's version: any change to its file gives another name."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count each text's tokens, encoding only contents that the cache lacks.

    ``cache`` is a folder of stored counts by content digest and tokenizer
    version; this call appends the counts it had to make.  Returns id,
    ``n_bytes`` and ``n_tokens``.  The content is the text's UTF-8 bytes, with
    NULL as empty (0 tokens).  Equal texts are encoded once.  NULL and repeated
    ids keep their rows.  An empty table gives no rows and adds none.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("content"))

    def known() -> DataFrame:
        counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        return counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                counts = np.diff(encoder.encode(part["text"])[1], prepend=0)
                yield pa.RecordBatch.from_arrays([part["content"], pa.array(counts, pa.int64())], ["content", "n_tokens"])

    misses = (rows.select("content", "text").join(known(), "content", "left_anti")
              .dropDuplicates(["content"]).mapInArrow(encode, "content string, n_tokens long"))
    (misses.withColumn("tokenizer", F.lit(version)).write.mode("append")
     .partitionBy("tokenizer").parquet(cache))
    return (rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
            .join(known(), "content").select(F.col("id").alias(id_col), "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, tables: str, tokenizer: str | None = None,
                          cache: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Without ``cache``, a new one is made for this run.
    """
    counts = count_tokens(read_table(spark, tables, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"),
                          cache or run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
