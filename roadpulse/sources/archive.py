"""An archive of the topic by broker day, from which history can be replayed after the broker drops it.

Every message is kept as it came, repeats included.  The archive is partitioned
by the UTC date of ``broker_ts``, so one day is read without the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.schemas import MESSAGE
from roadpulse.sources.summary_log import read_if_exists

DAY = "day"
TOPIC_PARTITION = ["topic", "topic_partition"]
ARCHIVE = T.StructType([*MESSAGE.fields, T.StructField(DAY, T.DateType())])


def _with_day(messages: DataFrame) -> DataFrame:
    return messages.select(*MESSAGE.fieldNames(), F.to_date("broker_ts").alias(DAY))


def read_archive(spark: SparkSession, path: str, days: Sequence | None = None) -> DataFrame:
    """The archived messages with their ``day``; with ``days``, only those dates are read."""
    archive = spark.read.schema(ARCHIVE).parquet(path)
    return archive if days is None else archive.filter(F.col(DAY).isin(list(days)))


def _day_digests(rows: DataFrame) -> DataFrame:
    """For each day, the number of messages and the sum of their hashes, which no order changes."""
    columns = MESSAGE.fieldNames()
    hashed = F.xxhash64(*columns, *[F.isnull(c) for c in columns]).cast("decimal(38,0)")
    return rows.groupBy(DAY).agg(F.count("*").alias("messages"), F.sum(hashed).alias("digest"))


def archive_days(messages: DataFrame, path: str) -> None:
    """Archive whole broker days, then compare what was stored with ``messages``.

    A day that is archived already is replaced, so archiving it again repeats
    nothing.  If it would lose messages, because the broker has dropped part of
    that day since, nothing is written and a ValueError is raised.
    """
    spark = messages.sparkSession
    rows = _with_day(messages)
    digests = _day_digests(rows)
    # One value for each day; as literals they prune the archive's partitions.
    days = [r[DAY] for r in rows.select(DAY).distinct().collect()]
    if read_if_exists(spark, path) is not None:
        stored = _day_digests(read_archive(spark, path, days)).select(DAY, F.col("messages").alias("stored"))
        shrunk = stored.join(digests, DAY).filter("messages < stored").select(F.min(DAY)).first()[0]
        if shrunk:
            raise ValueError(f"the archive holds more messages of {shrunk} than the topic does now")
    (rows.hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(DAY).parquet(path))
    wrong = digests.exceptAll(_day_digests(read_archive(spark, path, days))).select(F.min(DAY)).first()[0]
    if wrong:
        raise RuntimeError(f"the archive of {wrong} differs from its messages")


def manifest(archive: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Messages, payload bytes and offsets of each day and topic partition, and how many offsets are missing.

    A missing offset has smaller and larger ones in its topic partition, on any
    day.  It counts for the day of the next larger one.  Offsets are compared in
    blocks, and then only the blocks' ends, so that a topic partition with most
    of the messages is no single task.
    """
    within = Window.partitionBy(*TOPIC_PARTITION, "block").orderBy("topic_offset", DAY)
    earlier = (Window.partitionBy(*TOPIC_PARTITION).orderBy("block")
               .rangeBetween(Window.unboundedPreceding, -1))
    offset, before = F.col("topic_offset"), F.col("before")
    blocks = (
        archive.select(DAY, *TOPIC_PARTITION, offset, F.coalesce(F.length("payload"), F.lit(0)).alias("bytes"),
                       F.floor(offset / block_size).alias("block"))
        .withColumn("before", F.lag(offset).over(within))
        .groupBy(DAY, *TOPIC_PARTITION, "block")
        .agg(F.count("*").alias("messages"), F.sum("bytes").alias("payload_bytes"),
             F.min(offset).alias("first_offset"), F.max(offset).alias("last_offset"),
             F.sum(F.greatest(offset - before - 1, F.lit(0))).alias("inside"),
             F.min(F.when(before.isNull(), offset)).alias("opening")))
    edge = F.col("opening") - F.max("last_offset").over(earlier) - 1
    return (blocks.withColumn("missing", F.coalesce("inside", F.lit(0)) + F.coalesce(edge, F.lit(0)))
            .groupBy(DAY, *TOPIC_PARTITION)
            .agg(F.sum("messages").alias("messages"), F.sum("payload_bytes").alias("payload_bytes"),
                 F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
                 F.sum("missing").alias("missing_offsets")))
