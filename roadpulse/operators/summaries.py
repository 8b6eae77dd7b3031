"""Tumbling event-time window summaries of traffic readings.

The same functions serve batch and Structured Streaming: pass a streaming
DataFrame (with or without a watermark) and the result is a streaming
aggregate.  ``value`` is a rate (cars per minute), so it is averaged, never
summed.  A NULL location is a group of its own; a NULL event time falls out of
every window; a group whose values are all NULL has NULL statistics and
``data_points`` 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.schemas import HOURLY_COLUMNS, REALTIME_COLUMNS

REALTIME_WINDOW = "5 minutes"
REALTIME_DELAY = "10 minutes"
HOURLY_WINDOW = "1 hour"
HOURLY_DELAY = "1 hour"


def _windowed(readings: DataFrame, duration: str, ts: str, delay: str | None):
    if delay is not None:
        readings = readings.withWatermark(ts, delay)
    return readings.groupBy(F.window(F.col(ts), duration).alias("window"), F.col("location"))


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("start_time"), F.col("window.end").alias("end_time")]


def window_summary(readings: DataFrame, duration: str = REALTIME_WINDOW, ts: str = "timestamp",
                   delay: str | None = None) -> DataFrame:
    """Mean, max, min and count of non-NULL values per (window, location)."""
    value = F.col("value")
    out = _windowed(readings, duration, ts, delay).agg(
        F.avg(value).alias("avg_traffic_count"),
        F.max(value).alias("max_traffic_count"),
        F.min(value).alias("min_traffic_count"),
        F.count(value).alias("data_points"))
    return out.select(*_bounds(), *REALTIME_COLUMNS[2:])


def realtime_summary(readings: DataFrame, window: str = REALTIME_WINDOW, ts: str = "timestamp",
                     delay: str | None = None) -> DataFrame:
    """The 5-minute summary: avg, max, min and count per location and window."""
    return window_summary(readings, window, ts, delay)


def daily_summary(readings: DataFrame, ts: str = "timestamp") -> DataFrame:
    """The 5-minute summary logic over one-day, epoch-aligned UTC windows."""
    return window_summary(readings, "1 day", ts)


def hourly_summary(readings: DataFrame, window: str = HOURLY_WINDOW, ts: str = "timestamp",
                   delay: str | None = None) -> DataFrame:
    """Mean value per location and hour, from raw readings (not from 5-minute rows)."""
    out = _windowed(readings, window, ts, delay).agg(F.avg("value").alias("avg_traffic_count"))
    return out.select(*_bounds(), *HOURLY_COLUMNS[2:])


def archived_traffic(readings: DataFrame, ts: str = "reading_ts") -> DataFrame:
    """Archived readings restricted to sensor type exactly ``traffic``."""
    return readings.filter(F.col("sensor_type") == F.lit("traffic")).select(
        F.col(ts).alias("timestamp"), "location", "sensor_type", "value")
