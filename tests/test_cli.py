"""The command-line jobs over small folders."""

import pytest

from roadpulse import cli
from tests.rows import messages, reading


def test_stream_backfill_compact_and_dashboard(spark, tmp_path):
    folder = str(tmp_path / "landing")
    payloads = [reading("2024-01-01T10:01:00", "A", 10), reading("2024-01-01T10:07:00", "B", 30),
                reading("2024-01-01T10:08:00", "B", 50)]
    messages(spark, payloads).write.parquet(folder)
    rt, hr = str(tmp_path / "rt"), str(tmp_path / "hr")
    args = cli.parser().parse_args(["stream", "--folder", folder, "--checkpoint", str(tmp_path / "ck"), "--once",
                                    "--realtime-log", rt, "--hourly-log", hr])
    cli.cmd_stream(spark, args)
    assert cli._read_log(spark, rt).count() == 2

    readings = spark.createDataFrame([("2024-01-01 09:01:00", "A", "traffic", 4)],
                                     "reading_ts string, location string, sensor_type string, value int")
    readings = readings.selectExpr("CAST(reading_ts AS TIMESTAMP) AS reading_ts", "location", "sensor_type", "value")
    readings.write.parquet(str(tmp_path / "readings"))
    cli.cmd_backfill(spark, cli.parser().parse_args(
        ["backfill", "--readings", str(tmp_path / "readings"), "--start", "2024-01-01 09:00:00",
         "--end", "2024-01-01 10:00:00", "--realtime-log", rt, "--hourly-log", hr]))
    assert cli._read_log(spark, rt).filter("batch_id = -1").count() == 1

    cli.cmd_compact(spark, cli.parser().parse_args(
        ["compact", "--log", rt, "--table", str(tmp_path / "compact"), "--staging", str(tmp_path / "stage")]))
    assert cli._read_log(spark, str(tmp_path / "compact")).count() == 3

    out = str(tmp_path / "dash")
    cli.cmd_dashboard(spark, cli.parser().parse_args(
        ["dashboard", "--realtime-log", rt, "--hourly-log", hr, "--as-of", "2024-01-01 11:00:00", "--out", out]))
    summary = spark.read.parquet(f"{out}/summary").first()
    assert summary["active_locations"] == 2 and summary["has_data"] is True
    # slots 09:00 (backfilled), 10:00 and 10:05 for locations A and B
    assert spark.read.parquet(f"{out}/heatmap").count() == 6


def test_backfill_of_five_minutes_with_an_offset(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = spark.createDataFrame([(f"2024-01-01 {t}:00", "A", "traffic", 4) for t in ("07:56", "08:01", "10:01")],
                                 "reading_ts string, location string, sensor_type string, value int")
    rows.withColumn("reading_ts", rows.reading_ts.cast("timestamp")).write.parquet(str(tmp_path / "readings"))
    cli.cmd_backfill(spark, cli.parser().parse_args(
        ["backfill", "--readings", str(tmp_path / "readings"), "--start", "2024-01-01 10:00:00+02:00",
         "--end", "2024-01-01 10:05:00+02:00", "--realtime-log", log]))
    assert [r["start_time"].hour for r in cli._read_log(spark, log).collect()] == [8]


def test_backfill_rejects_an_unaligned_range(spark, tmp_path):
    with pytest.raises(ValueError):
        cli.cmd_backfill(spark, cli.parser().parse_args(
            ["backfill", "--readings", str(tmp_path), "--start", "2024-01-01 09:01:00", "--end", "2024-01-01 10:00:00"]))


def test_stream_can_decode_once(spark, tmp_path):
    folder = str(tmp_path / "landing")
    messages(spark, [reading("2024-01-01T10:01:00", "A", 10), reading("2024-01-01T10:02:00", "A", 20)]).write.parquet(folder)
    rt = str(tmp_path / "rt")
    cli.cmd_stream(spark, cli.parser().parse_args(
        ["stream", "--folder", folder, "--checkpoint", str(tmp_path / "ck"), "--once", "--realtime-log", rt,
         "--readings", str(tmp_path / "readings")]))
    (row,) = cli._read_log(spark, rt).collect()
    assert (row["avg_traffic_count"], row["data_points"]) == (15.0, 2)
    assert spark.read.parquet(str(tmp_path / "readings")).count() == 2


def test_compact_an_hourly_log(spark, tmp_path):
    from tests.rows import utc
    import datetime as dt
    rows = [(utc("2024-01-01 10:00:00"), utc("2024-01-01 11:00:00"), "A", 10.0, 1),
            (utc("2024-01-01 10:00:00"), utc("2024-01-01 11:00:00"), "A", 30.0, 2),
            (utc("2024-01-01 10:00:00"), utc("2024-01-01 11:00:00"), "A", 30.0, 2)]
    log = str(tmp_path / "hourly")
    spark.createDataFrame(rows, "start_time timestamp, end_time timestamp, location string, "
                                "avg_traffic_count double, batch_id long").write.parquet(log)
    table = str(tmp_path / "compact")
    cli.cmd_compact(spark, cli.parser().parse_args(
        ["compact", "--hourly", "--log", log, "--table", table, "--staging", str(tmp_path / "stage")]))
    (row,) = cli._read_log(spark, table).collect()
    assert (row["avg_traffic_count"], row["batch_id"]) == (30.0, 2)
    assert row["end_time"] - row["start_time"] == dt.timedelta(hours=1)
