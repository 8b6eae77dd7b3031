"""Window edges, NULL handling and the summary laws."""

import datetime as dt

from pyspark.sql import functions as F

from roadpulse.operators import backfill, summaries
from tests.rows import naive

SCHEMA = "timestamp timestamp, location string, sensor_type string, value int"


def test_window_edges_and_nulls(spark):
    rows = [(naive("2024-01-01 10:04:59.999999"), None, "traffic", 3),
            (naive("2024-01-01 10:05:00"), "A", "traffic", None),
            (None, "A", "traffic", 1)]
    out = summaries.realtime_summary(spark.createDataFrame(rows, SCHEMA)).orderBy("start_time").collect()
    assert [tuple(r) for r in out] == [
        (naive("2024-01-01 10:00:00"), naive("2024-01-01 10:05:00"), None, 3.0, 3, 3, 1),
        (naive("2024-01-01 10:05:00"), naive("2024-01-01 10:10:00"), "A", None, None, None, 0)]


def test_hourly_and_daily_windows_are_epoch_aligned(spark):
    rows = [(naive("2024-01-01 23:59:59"), "A", "traffic", 10), (naive("2024-01-02 00:00:00"), "A", "traffic", 20)]
    df = spark.createDataFrame(rows, SCHEMA)
    hours = summaries.hourly_summary(df).orderBy("start_time").collect()
    assert [(r["start_time"], r["avg_traffic_count"]) for r in hours] == [
        (naive("2024-01-01 23:00:00"), 10.0), (naive("2024-01-02 00:00:00"), 20.0)]
    days = summaries.daily_summary(df).orderBy("start_time").collect()
    assert [(r["start_time"], r["end_time"]) for r in days] == [
        (naive("2024-01-01 00:00:00"), naive("2024-01-02 00:00:00")),
        (naive("2024-01-02 00:00:00"), naive("2024-01-03 00:00:00"))]


def test_repeats_count_and_case_matters(spark):
    t = naive("2024-01-01 10:00:00")
    rows = [(t, "A", "traffic", 10), (t, "A", "traffic", 10), (t, "a", "traffic", 40), (t, "A ", "traffic", 1)]
    out = {r["location"]: (r["data_points"], r["avg_traffic_count"])
           for r in summaries.realtime_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {"A": (2, 10.0), "a": (1, 40.0), "A ": (1, 1.0)}


def test_summary_laws_on_real_messages(spark):
    from roadpulse.plans import message_jobs
    from tests.support import data_dir
    path = data_dir("odd")
    out = message_jobs.realtime_summary(spark, path)
    bad = out.filter((F.col("min_traffic_count") > F.col("avg_traffic_count"))
                     | (F.col("avg_traffic_count") > F.col("max_traffic_count")))
    assert bad.count() == 0
    usable = message_jobs.sensor_filter(spark, path).filter("timestamp IS NOT NULL AND value IS NOT NULL")
    assert out.agg(F.sum("data_points")).first()[0] == usable.count()


def test_backfill_rejects_unaligned_ranges(spark):
    import pytest
    with pytest.raises(ValueError):
        backfill.check_aligned("2024-01-01 00:01:00", "2024-01-02 00:00:00", "5 minutes")
    with pytest.raises(ValueError):
        backfill.check_aligned("2024-01-01 00:05:00", "2024-01-02 00:00:00", "1 hour")
    lo, hi = backfill.check_aligned("2024-01-01 00:05:00", "2024-01-01 00:10:00", "5 minutes")
    assert hi - lo == dt.timedelta(minutes=5)


def test_backfill_rows_are_stamped(spark):
    rows = [(naive("2024-01-01 10:01:00"), "A", "traffic", 10), (naive("2024-01-01 11:01:00"), "A", "traffic", 30),
            (naive("2024-01-01 10:02:00"), "A", "weather", 99)]
    readings = spark.createDataFrame(rows, "reading_ts timestamp, location string, sensor_type string, value int")
    out = backfill.backfill_realtime_rows(readings, "2024-01-01 10:00:00", "2024-01-01 11:00:00").collect()
    assert [(r["start_time"], r["avg_traffic_count"], r["batch_id"]) for r in out] == [
        (naive("2024-01-01 10:00:00"), 10.0, -1)]
