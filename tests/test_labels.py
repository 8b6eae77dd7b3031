"""Column helpers: day parts, tumbling starts, durations and labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import labels


def test_day_part_bands(spark):
    hours = list(range(24))
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, h, 30),) for h in hours], "ts timestamp")
    got = {r["h"]: (r["part"], r["base"]) for r in df.select(
        F.hour("ts").alias("h"), labels.day_part(F.col("ts")).alias("part"),
        labels.day_part_baseline(F.col("ts")).alias("base")).collect()}
    rush, night = {7, 8, 9, 17, 18, 19}, {22, 23, 0, 1, 2, 3, 4, 5}
    for h in hours:
        expected = ("rush", 80) if h in rush else ("night", 20) if h in night else ("normal", 50)
        assert got[h] == expected, h


def test_tumbling_start_matches_window_even_before_1970(spark):
    times = [dt.datetime(1969, 12, 31, 23, 58, 30), dt.datetime(2024, 1, 1, 10, 4, 59, 999999),
             dt.datetime(2024, 1, 1, 10, 5)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    rows = df.select(labels.tumbling_start(F.col("ts"), "5 minutes").alias("a"),
                     F.window("ts", "5 minutes").start.alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)


def test_durations():
    assert labels.duration_seconds("5 minutes") == 300
    assert labels.duration_seconds("1 hour") == 3600
    assert labels.duration_seconds("1 day") == 86400
    with pytest.raises(ValueError):
        labels.duration_seconds("3 fortnights")


def test_labels_and_status(spark):
    df = spark.createDataFrame([(60.04, 3, dt.datetime(2024, 1, 2, 0, 5)), (None, 4, None)],
                               "x double, n int, ts timestamp")
    rows = df.select(labels.one_decimal(F.col("x")).alias("d"), labels.online_status(F.col("n")).alias("s"),
                     labels.clock_label(F.col("ts")).alias("c"), labels.slot_label(F.col("ts")).alias("slot")).collect()
    assert tuple(rows[0]) == ("60.0", "All Online", "00:05:00", "00:05")
    assert tuple(rows[1]) == (None, "Some Offline", None, None)


def test_cutoff_with_fixed_clock(spark):
    row = spark.range(1).select(labels.cutoff("2024-01-02 00:10:00", "2 hours").alias("c")).first()
    assert row["c"] == dt.datetime(2024, 1, 1, 22, 10)
