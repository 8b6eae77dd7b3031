"""The topic archive, the field report and temperatures on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.decode import payload_fields
from roadpulse.operators.summaries import archived_traffic, hourly_summary
from roadpulse.operators.weather import with_temperature
from roadpulse.schemas import ARCHIVED_READING, MESSAGE
from roadpulse.sources.archive import archive_days, manifest, read_archive
from tests.rows import messages, utc
from tests.support import assert_same_rows, spark_rows


def topic(spark, records):
    """Messages from (partition, offset, broker time, payload) tuples."""
    return spark.createDataFrame([(i, "road-readings", part, offset, utc(ts), None, payload)
                                  for i, (part, offset, ts, payload) in enumerate(records)], MESSAGE)


RECORDS = [(0, 3, "2024-01-01 10:00", b"abc"), (0, 4, "2024-01-01 11:00", None), (0, 4, "2024-01-01 11:00", None),
           (0, 9, "2024-01-03 00:00", b"x"), (0, 9, "2024-01-02 23:59", b"xy"), (0, 20, "2024-01-03 01:00", b""),
           (1, 100, "2024-01-03 02:00", b"z")]


@pytest.mark.parametrize("block_size", [1, 2, 5, 1 << 20])
def test_manifest_counts_each_missing_offset_once(spark, block_size):
    archive = topic(spark, RECORDS).withColumn("day", F.to_date("broker_ts"))
    got = {(str(r["day"]), r["topic_partition"]): tuple(r)[3:] for r in manifest(archive, block_size).collect()}
    assert got == {("2024-01-01", 0): (3, 3, 3, 4, 0), ("2024-01-02", 0): (1, 2, 9, 9, 4),
                   ("2024-01-03", 0): (2, 1, 9, 20, 10), ("2024-01-03", 1): (1, 1, 100, 100, 0)}


def test_archiving_again_changes_nothing(spark, tmp_path):
    path, rows = str(tmp_path / "archive"), topic(spark, RECORDS)
    archive_days(rows, path)
    first = spark_rows(read_archive(spark, path))
    assert_same_rows([r[:-1] for r in first], spark_rows(rows))
    archive_days(rows.filter("broker_ts >= '2024-01-03'"), path)
    archive_days(rows, path)
    assert_same_rows(spark_rows(read_archive(spark, path)), first)
    day = read_archive(spark, path, [dt.date(2024, 1, 2)])
    assert day.count() == 1
    assert "PartitionFilters: [isnotnull(day" in day._jdf.queryExecution().executedPlan().toString()


def test_a_day_that_the_topic_lost_in_part_stays_archived(spark, tmp_path):
    path, rows = str(tmp_path / "archive"), topic(spark, RECORDS)
    archive_days(rows, path)
    with pytest.raises(ValueError, match="2024-01-01"):
        archive_days(rows.filter("topic_offset > 3"), path)
    assert read_archive(spark, path).count() == len(RECORDS)


def test_empty_topic(spark, tmp_path):
    archive_days(topic(spark, []), str(tmp_path / "archive"))
    assert manifest(read_archive(spark, str(tmp_path / "archive"))).count() == 0


def test_field_types(spark):
    payloads = [b'{"a":1,"a":2,"a":"x","b":5.0}', b' { "b" : 1e3 , "a" : -0 } ', b'{"big":' + b"9" * 60 + b',"n":null}',
                b'{"o":{"a":1.5,"c":2},"l":[{"c":1}],"t":true,"\\u0041":"\\"a\\":1"}', b'{"A":"","a ":12345678901234567890}',
                b"[1]", b"7", b'{"a":1', b'{"a":1},{"a":1}', b"{}", b"", None, b'{"a":"\xff"}']
    got = {(r["field"], r["type"]): r["messages"] for r in payload_fields(messages(spark, payloads)).collect()}
    assert got == {("a", "integer"): 2, ("a", "string"): 1, ("b", "decimal"): 2, ("big", "integer"): 1, ("n", "null"): 1,
                   ("o", "object"): 1, ("l", "array"): 1, ("t", "boolean"): 1, ("A", "string"): 2, ("a ", "integer"): 1}


def test_last_temperature_before_the_hour_ends(spark):
    rows = [("10:05", "a", "traffic", 4), ("12:30", "a", "traffic", 6), ("12:40", None, "traffic", 8), ("09:10", "b", "traffic", 1),
            ("08:00", "a", "weather", 3), ("11:00", "a", "weather", 9), ("11:00", "a", "weather", 7), ("13:00", "a", "weather", 1),
            ("12:59", "a", "weather", None), ("12:00", None, "weather", 5), ("12:10", "a", "Weather", 5), ("10:00", "b", "weather", 2)]
    readings = spark.createDataFrame([(utc(f"2024-01-01 {t}"), *rest) for t, *rest in rows], ARCHIVED_READING)
    hourly = hourly_summary(archived_traffic(readings))
    for source in (readings, readings.union(readings.filter("sensor_type = 'weather'"))):
        got = {(r["start_time"].hour, r["location"]): (r["temperature"], r["measured_at"] and r["measured_at"].hour)
               for r in with_temperature(hourly, source).collect()}
        assert got == {(10, "a"): (3, 8), (12, "a"): (9, 11), (12, None): (None, None), (9, "b"): (None, None)}
