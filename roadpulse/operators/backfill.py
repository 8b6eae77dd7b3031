"""Bulk-loading past summaries computed from archived readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.labels import duration_seconds
from roadpulse.operators.summaries import archived_traffic, hourly_summary, realtime_summary
from roadpulse.schemas import BACKFILL_BATCH_ID


def _parse(ts) -> dt.datetime:
    """A time with its offset, if it has one, and otherwise in UTC."""
    if not isinstance(ts, dt.datetime):
        ts = dt.datetime.fromisoformat(str(ts))
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def check_aligned(start, end, window: str) -> tuple[dt.datetime, dt.datetime]:
    """Both ends of a backfill range must fall on window boundaries (UTC)."""
    lo, hi = _parse(start), _parse(end)
    width = duration_seconds(window)
    for label, t in (("start", lo), ("end", hi)):
        if int(t.timestamp() * 1_000_000) % (width * 1_000_000) != 0:
            raise ValueError(f"backfill {label} {t.isoformat()} is not on a {window} boundary")
    if hi <= lo:
        raise ValueError("backfill end must be after its start")
    return lo, hi


def _in_range(readings: DataFrame, lo: dt.datetime, hi: dt.datetime, ts: str) -> DataFrame:
    rows = archived_traffic(readings, ts)
    return rows.filter((F.col("timestamp") >= F.lit(lo)) & (F.col("timestamp") < F.lit(hi)))


def backfill_realtime_rows(readings: DataFrame, start, end, ts: str = "reading_ts") -> DataFrame:
    """5-minute summaries of [start, end) stamped with the backfill batch id.

    The range is checked before any job runs, so a bad range writes nothing.
    """
    lo, hi = check_aligned(start, end, "5 minutes")
    out = realtime_summary(_in_range(readings, lo, hi, ts))
    return out.withColumn("batch_id", F.lit(BACKFILL_BATCH_ID).cast("bigint"))


def backfill_hourly_rows(readings: DataFrame, start, end, ts: str = "reading_ts") -> DataFrame:
    """Hourly means of [start, end) stamped with the backfill batch id."""
    lo, hi = check_aligned(start, end, "1 hour")
    out = hourly_summary(_in_range(readings, lo, hi, ts))
    return out.withColumn("batch_id", F.lit(BACKFILL_BATCH_ID).cast("bigint"))
