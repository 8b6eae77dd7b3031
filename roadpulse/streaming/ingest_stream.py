"""Incremental ingest: topic messages to a typed readings table and a quarantine.

Rows whose payload is a JSON object go to the readings table (no sensor
filter), the rest to the quarantine with their reason.  Both are partitioned by
date, the readings by event date and the quarantine by broker date.  Each row
keeps the key of its message, and a message whose key is stored already is not
written again, whether a micro-batch is replayed or the whole topic is read
anew with another checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.codec import READING_FIELDS, decoded_columns, parse_payloads, problem_column
from roadpulse.sources.summary_log import read_if_exists

INGEST_QUERY = "ingest_readings"
KEY = "message_key"
DAY = "day"


def split_messages(messages: DataFrame) -> DataFrame:
    """Messages with their key, decoded fields and the payload problem (NULL when fine).

    The key is the message id or, where a topic gives none, the message's
    topic, partition and offset.
    """
    keep = ["msg_id", "topic", "topic_partition", "topic_offset", "broker_ts", "payload"]
    key = F.coalesce(F.col("msg_id").cast("string"), F.concat_ws(":", "topic", "topic_partition", "topic_offset"))
    return parse_payloads(messages, keep).select(
        key.alias(KEY), *keep, problem_column().alias("reason"), F.struct(*decoded_columns()).alias("r"))


def readings_part(split: DataFrame) -> DataFrame:
    return split.filter(F.col("reason").isNull()).select(
        KEY, "msg_id", "broker_ts", *[F.col(f"r.{c}").alias(c) for c in READING_FIELDS])


def quarantine_part(split: DataFrame) -> DataFrame:
    return split.filter(F.col("reason").isNotNull()).select(
        KEY, "msg_id", "topic_partition", "topic_offset", "broker_ts", "reason", "payload")


def append_new(rows: DataFrame, path: str, date_of: str, span: tuple, files_per_date: int = 8) -> None:
    """Append the rows whose message key the table lacks, a few files for each date.

    ``span`` holds the rows' first and last broker time; only stored rows from
    the same stretch are compared.
    """
    stored = read_if_exists(rows.sparkSession, path)
    if stored is not None:
        near = stored.filter(F.col("broker_ts").between(*map(F.lit, span)) | F.col("broker_ts").isNull())
        rows = rows.join(near.select(KEY), KEY, "left_anti")
    rows = rows.withColumn(DAY, F.to_date(date_of))
    (rows.repartition(DAY, F.pmod(F.xxhash64(KEY), F.lit(files_per_date)))
     .write.mode("append").partitionBy(DAY).parquet(path))


def ingest_writer(readings_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        split, span = split_messages(batch), tuple(batch.agg(F.min("broker_ts"), F.max("broker_ts")).first())
        append_new(readings_part(split), readings_path, "timestamp", span)
        append_new(quarantine_part(split), quarantine_path, "broker_ts", span)
    return write


def start_ingest(messages: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start the ingest query over a message stream."""
    return (messages.writeStream.queryName(INGEST_QUERY)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(ingest_writer(readings_path, quarantine_path))
            .trigger(**(trigger or {"availableNow": True}))
            .start())
