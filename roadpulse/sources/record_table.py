"""A table of topic records that holds each record once, whatever the broker delivers again.

A record is named by topic, partition and offset.  If it is delivered several
times, the earliest delivery stands, then the one with the smallest payload.
Records that are JSON objects have the reading fields; the others have a
``reason`` and are the quarantine.  Both lie in one table, so a record can't be
in both or in neither, even if its later delivery was fine and an earlier one
turns up broken.

The table is partitioned by topic, partition and a block of offsets.  New
records are appended.  Only if an earlier delivery replaces a stored one is that
block written anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.codec import READING_FIELDS, decoded_columns, parse_payloads, problem_column
from roadpulse.session import run_folder
from roadpulse.sources.summary_log import read_if_exists

RECORD = ["topic", "topic_partition", "topic_offset"]
BLOCK = ["topic", "topic_partition", "offset_block"]
TABLE = ("topic_offset bigint, broker_ts timestamp, payload binary, reason string, timestamp timestamp, location string, "
         "sensor_type string, value int, topic string, topic_partition int, offset_block bigint")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All stored records; those with a ``reason`` are the quarantine."""
    if read_if_exists(spark, path) is None:
        return spark.createDataFrame([], TABLE)
    return spark.read.schema(TABLE).parquet(path)


def stored_readings(spark: SparkSession, path: str) -> DataFrame:
    """The typed readings, every sensor type and NULL field included."""
    return read_records(spark, path).filter(F.col("reason").isNull()).select(*RECORD, "broker_ts", *READING_FIELDS)


def stored_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The records that are not JSON objects, with the reason and their bytes."""
    return read_records(spark, path).filter(F.col("reason").isNotNull()).select(*RECORD, "broker_ts", "reason", "payload")


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row for each record: its earliest delivery."""
    return (records.groupBy(*RECORD).agg(F.min(F.struct("broker_ts", "payload")).alias("first"))
            .select(*RECORD, "first.*"))


def merge_records(records: DataFrame, path: str, block_size: int = 1 << 22) -> None:
    """Merge delivered records into the table at ``path``.

    Merging any of them again, in any order or after a merge that was cut off,
    leads to the same table.  Payloads are decoded once.
    """
    spark = records.sparkSession
    work = run_folder(spark, "merge-records")
    parsed = parse_payloads(first_deliveries(records), [*RECORD, "broker_ts"])
    parsed.select(*RECORD, "broker_ts", "payload", problem_column().alias("reason"), *decoded_columns(),
                  F.floor(F.col("topic_offset") / block_size).alias("offset_block")).write.parquet(f"{work}/new")
    new = spark.read.parquet(f"{work}/new")
    if read_if_exists(spark, path) is None:
        _append(new, path)
        return

    # One row for each block of offsets that the records fall into; as literals they prune the table's partitions.
    touched = new.select("topic_partition", "offset_block").distinct().collect()

    def near() -> DataFrame:
        return read_records(spark, path).filter(F.col("topic_partition").isin(sorted({r[0] for r in touched}))
                                                & F.col("offset_block").isin(sorted({r[1] for r in touched})))

    known = near().select(*RECORD, F.struct("broker_ts", "payload").alias("known"))
    compared = new.join(known, RECORD, "left")
    compared.filter(F.struct("broker_ts", "payload") < F.col("known")).drop("known").write.parquet(f"{work}/earlier")
    _append(compared.filter(F.col("known").isNull()).drop("known"), path)
    earlier = spark.read.schema(new.schema).parquet(f"{work}/earlier")
    if not earlier.isEmpty():
        kept = (near().join(earlier.select(*BLOCK).distinct(), BLOCK, "left_semi")
                .join(earlier.select(*RECORD), RECORD, "left_anti"))
        kept.unionByName(earlier).write.partitionBy(*BLOCK).parquet(f"{work}/blocks")
        (spark.read.schema(TABLE).parquet(f"{work}/blocks").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*BLOCK).parquet(path))


def _append(rows: DataFrame, path: str) -> None:
    """Append rows to their blocks; a block that gets many is shared between several tasks."""
    rows.hint("rebalance", *BLOCK).write.mode("append").partitionBy(*BLOCK).parquet(path)
