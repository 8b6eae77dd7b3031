"""Reduce an append-only summary log to its current revision per window.

The streaming job appends a row each time a micro-batch changes a window, and
replayed micro-batches append exact copies, so (``start_time``, ``location``)
repeats.  The current revision is the row that ranks highest; ranking is a
lexicographic struct comparison, where NULL ranks below every value, which
places a NULL ``batch_id`` below the backfill id -1 and -1 below every
streamed id.  The reduction is a single ``groupBy`` with a ``max`` over that
struct, so each task reduces its rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEYS = ["start_time", "location"]
REALTIME_RANK = ["batch_id", "data_points", "avg_traffic_count", "max_traffic_count",
                 "min_traffic_count", "end_time"]
HOURLY_RANK = ["batch_id", "avg_traffic_count", "end_time"]


def current_revision(log: DataFrame, rank: list[str], keys: list[str] = KEYS) -> DataFrame:
    """One row per ``keys``: the row whose ``rank`` columns compare greatest.

    Exact copies collapse, and every output column comes from the chosen row.
    """
    rest = [c for c in log.columns if c not in keys and c not in rank]
    best = F.max(F.struct(*[F.col(c) for c in rank + rest])).alias("best")
    return (log.groupBy(*keys).agg(best)
               .select(*keys, *[F.col(f"best.{c}").alias(c) for c in rank + rest]))


def current_revision_realtime(log: DataFrame) -> DataFrame:
    """Current 5-minute rows: greatest batch id, then data points, avg, max, min."""
    return current_revision(log, REALTIME_RANK).select(*log.columns)


def current_revision_hourly(log: DataFrame) -> DataFrame:
    """Current hourly rows: greatest batch id, then the greater average."""
    return current_revision(log, HOURLY_RANK).select(*log.columns)


def revision_history(log: DataFrame) -> DataFrame:
    """Every revision of the 5-minute log with the batches it was valid for.

    ``valid_from`` is the batch id of the revision (NULL: from the beginning)
    and ``valid_until`` the next greater one of its window (NULL: still valid).
    Rows of one window and batch are reduced to the one that ranks highest, so
    replayed batches leave no copies.
    """
    revisions = current_revision(log, REALTIME_RANK[1:], [*KEYS, "batch_id"])
    later = F.lead("batch_id").over(Window.partitionBy(*KEYS).orderBy("batch_id"))
    columns = [c for c in log.columns if c != "batch_id"]
    return revisions.withColumn("valid_until", later).select(
        *columns, F.col("batch_id").alias("valid_from"), "valid_until")


def valid_as_of(history: DataFrame, batch_id: int) -> DataFrame:
    """The revisions that readers of the log saw after micro-batch ``batch_id``."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= batch_id)
    return history.filter(begun & (F.col("valid_until").isNull() | (F.col("valid_until") > batch_id)))
