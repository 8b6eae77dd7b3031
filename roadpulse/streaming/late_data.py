"""Readings that a streaming summary drops as too late.

Spark counts dropped rows only after partial aggregation, and keeps that count
for the last micro-batches.  Here a query of its own stores each micro-batch's
usable readings, and the watermark that each batch met follows from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.labels import tumbling_start
from roadpulse.operators.decode import usable_readings

ARRIVALS_QUERY = "reading_arrivals"


def start_arrivals(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store every usable reading with the micro-batch that brought it.

    Started over the same source with the same limits as a summary query, it
    gets the same micro-batches.  A repeated one replaces its own rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    readings = usable_readings(messages, keep=("msg_id",)).select("msg_id", "timestamp", "location", "value")
    return (readings.writeStream.queryName(ARRIVALS_QUERY).option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start())


def dropped_readings(arrivals: DataFrame, window: str, delay: str) -> DataFrame:
    """The stored readings whose window had closed when they arrived.

    A micro-batch filters with the watermark of the batch before it, which
    holds the greatest event time up to the one before that, less ``delay``.
    Adds ``window_end`` and ``watermark``.  One row for each micro-batch goes
    through a single task to find the watermarks, and then to every task, so
    the readings are not shuffled.
    """
    newest = arrivals.groupBy("batch_id").agg(F.max("timestamp").alias("newest"))
    earlier = Window.orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -2)
    marks = newest.select("batch_id", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
    ends = tumbling_start(F.col("timestamp"), window) + F.expr(f"INTERVAL {window}")
    return (arrivals.withColumn("window_end", ends).join(F.broadcast(marks), "batch_id")
            .filter(F.col("window_end") <= F.col("watermark")))
