"""Finding windows that the streaming summaries missed or left short of readings.

A reading that comes too late for its window is dropped by the stream, and a
window whose readings all came too late has no row at all.  The stored messages
still hold them, so a batch summary shows what the log lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.revisions import current_revision_realtime
from roadpulse.schemas import BACKFILL_BATCH_ID, REALTIME_LOG


def short_windows(complete: DataFrame, current: DataFrame) -> DataFrame:
    """Rows of ``complete`` whose window ``current`` lacks or holds with fewer data points.

    Both have one row per window start and location; a NULL location matches a
    NULL location.
    """
    known = current.select(F.col("start_time").alias("known_start"), F.col("location").alias("known_location"),
                           F.col("data_points").alias("known_points"))
    same = (F.col("start_time") == F.col("known_start")) & F.col("location").eqNullSafe(F.col("known_location"))
    return (complete.join(known, same, "left")
            .filter(F.col("known_start").isNull() | (F.col("known_points") < F.col("data_points")))
            .select(*complete.columns))


def next_batch_id(log: DataFrame) -> int:
    """An id above all those of the log, and above the backfill's."""
    return max(BACKFILL_BATCH_ID, log.agg(F.max("batch_id")).first()[0] or 0) + 1


def repairs(complete: DataFrame, log: DataFrame, batch_id: int) -> DataFrame:
    """New revisions for the short windows of a 5-minute revision log.

    With the log's next id as ``batch_id`` they outrank what they replace, and
    the log as of an earlier batch still reads as it did.  If
    the stream later revises a repaired window without the readings it had
    dropped, the next repair finds the window short again.
    """
    rows = short_windows(complete, current_revision_realtime(log))
    return rows.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*REALTIME_LOG.fieldNames())
