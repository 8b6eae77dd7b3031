"""Small literal inputs built by the tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from roadpulse.schemas import MESSAGE, REALTIME_LOG

BROKER = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def messages(spark, payloads, start_id: int = 1, broker=None):
    """A messages table with one row per payload (bytes or None)."""
    rows = []
    for i, p in enumerate(payloads):
        ts = (broker[i] if isinstance(broker, list) else broker) or BROKER + dt.timedelta(seconds=i)
        rows.append((start_id + i, "road-readings", 0, start_id + i, ts, None, p))
    return spark.createDataFrame(rows, MESSAGE)


def reading(ts: str, location, value, sensor_type: str = "traffic") -> bytes:
    """One JSON reading as a producer sends it."""
    import json
    return json.dumps({"timestamp": ts, "location": location, "sensor_type": sensor_type,
                       "value": value}).encode()


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def naive(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def realtime_log(spark, rows):
    """A 5-minute revision log from (start, location, avg, max, min, points, batch) tuples."""
    out = []
    for start, loc, avg, mx, mn, pts, batch in rows:
        s = utc(start)
        out.append((s, s + dt.timedelta(minutes=5), loc, avg, mx, mn, pts, batch))
    return spark.createDataFrame(out, REALTIME_LOG)
