"""Decoding, filtering and validating raw topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.codec import ANY_FIELDS, decoded_columns, field_types, parse_payloads, problem_column

TRAFFIC = "traffic"
#: What a message takes in memory besides its payload, roughly.
MESSAGE_BYTES = 64
#: Spark deals rows to this many parts (``spark.shuffle.sort.bypassMergeThreshold``) without holding them in memory.
UNSORTED_PARTS = 200


def decode_readings(messages: DataFrame, payload: str = "payload",
                    keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """One row per message: the ``keep`` columns and the four reading fields.

    All messages stay, repeats included; payloads that are not JSON objects
    decode to four NULLs.  Only ``keep`` and ``payload`` are read from the scan.
    Rows are decoded where they are; call ``repartition`` first if a table's few
    large files give too few tasks.
    """
    return parse_payloads(messages, list(keep), payload).select(*keep, *decoded_columns(payload))


def filter_sensor(readings: DataFrame, sensor_type: str = TRAFFIC) -> DataFrame:
    """Rows whose sensor type equals ``sensor_type`` exactly (NULL rejected)."""
    return readings.filter(F.col("sensor_type") == F.lit(sensor_type))


def traffic_readings(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Decoded messages that the summaries aggregate: exactly ``traffic``."""
    return filter_sensor(decode_readings(messages, keep=keep))


def usable_readings(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Traffic readings with an event time, the rows a window can hold."""
    return (traffic_readings(messages, keep=keep)
            .filter(F.col("timestamp").isNotNull()))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a JSON object, with the reason and raw bytes."""
    keep = ["msg_id", "topic_partition", "topic_offset", "broker_ts"]
    parsed = parse_payloads(messages, keep)
    return (parsed.select(*keep, problem_column().alias("reason"), "payload")
                  .filter(F.col("reason").isNotNull()))


def write_quarantine(messages: DataFrame, path: str) -> None:
    """Append the messages that are not JSON objects, with their reason, to a quarantine table."""
    malformed_messages(messages).write.mode("append").parquet(path)


def decode_quality_counts(messages: DataFrame) -> DataFrame:
    """One row of counts: messages, undecodable, NULL fields, not traffic, usable.

    A single global aggregation; each task counts its share and only one row
    per task reaches the final merge.
    """
    parsed = parse_payloads(messages, [])
    decoded = parsed.select(problem_column().alias("problem"), F.struct(*decoded_columns()).alias("r"))
    ok = F.col("problem").isNull()
    traffic = F.col("r.sensor_type") == F.lit(TRAFFIC)
    zero = F.lit(0).cast("bigint")
    return decoded.agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.count_if(~ok), zero).alias("undecodable"),
        F.coalesce(F.count_if(ok & F.col("r.timestamp").isNull()), zero).alias("null_timestamp"),
        F.coalesce(F.count_if(ok & F.col("r.location").isNull()), zero).alias("null_location"),
        F.coalesce(F.count_if(ok & F.col("r.value").isNull()), zero).alias("null_value"),
        F.coalesce(F.count_if(ok & ~F.coalesce(traffic, F.lit(False))), zero).alias("not_traffic"),
        F.coalesce(F.count_if(ok & traffic & F.col("r.timestamp").isNotNull()), zero).alias("usable"),
    )


def duplicate_payloads(messages: DataFrame, part_bytes: int = 48 << 20) -> DataFrame:
    """Payloads sent two or more times, compared byte for byte.

    Nearly all payloads differ, so a task that groups them holds its whole share.
    They are therefore dealt by their total size, which a pass of its own measures:
    about ``part_bytes`` for each task, and up to four times that where it would
    take more than ``UNSORTED_PARTS`` tasks.  Copies are first counted among
    messages dealt by their place in the topic, so a payload repeated very often
    does not go to one task.
    """
    sent = messages.filter(F.col("payload").isNotNull() & (F.length("payload") > 0))
    size = sent.agg(F.sum(F.length("payload") + F.lit(MESSAGE_BYTES))).first()[0] or 0
    parts = max(messages.sparkSession.sparkContext.defaultParallelism,
                min(size // part_bytes, UNSORTED_PARTS), size // (4 * part_bytes))
    # Many more groups than tasks, so that hashing spreads them evenly.
    group = F.pmod(F.xxhash64("topic_partition", "topic_offset"), F.lit(64 * parts))
    counted = (sent.select("payload", "msg_id", "broker_ts", group.alias("group")).repartition(parts, "group")
                   .groupBy("payload", "group")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.min("msg_id").alias("first_msg_id"),
                        F.min("broker_ts").alias("first_broker_ts"),
                        F.max("broker_ts").alias("last_broker_ts")))
    return (counted.drop("group").repartition(parts, "payload")
                   .groupBy("payload")
                   .agg(F.sum("copies").alias("copies"),
                        F.min("first_msg_id").alias("first_msg_id"),
                        F.min("first_broker_ts").alias("first_broker_ts"),
                        F.max("last_broker_ts").alias("last_broker_ts"))
                   .filter(F.col("copies") >= 2))


def payload_fields(messages: DataFrame) -> DataFrame:
    """Which top-level fields and value types the JSON objects have, in how many messages and since when.

    The fixed schema turns renamed or retyped fields into NULL; here they show.
    A message that repeats a field counts once for each type.
    """
    found = parse_payloads(messages, ["broker_ts"], schema=ANY_FIELDS).select("broker_ts", F.inline(field_types()))
    return found.groupBy("field", "type").agg(F.count("*").alias("messages"), F.min("broker_ts").alias("first_seen"),
                                              F.max("broker_ts").alias("last_seen"))
