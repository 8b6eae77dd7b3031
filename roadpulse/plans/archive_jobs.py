"""Jobs over the archived readings and the summary logs that write tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import backfill, decode, forecast, repair, revisions, summaries, weather
from roadpulse.operators.revisions import current_revision_realtime
from roadpulse.schemas import HOURLY_LOG, REALTIME_LOG
from roadpulse.session import ensure_utc, run_folder
from roadpulse.sources import archive, summary_log, topic
from roadpulse.sources.tables import read_messages, read_readings, read_realtime_log

BACKFILL_START = "2026-03-02 00:00:00"
BACKFILL_END = "2026-03-03 00:00:00"
FORECAST_AT = "2026-03-15 00:00:00"


def readings_realtime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute summaries recomputed from the archived readings."""
    ensure_utc(spark)
    return summaries.realtime_summary(summaries.archived_traffic(read_readings(spark, tables_dir)))


def readings_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means recomputed from the archived readings."""
    ensure_utc(spark)
    return summaries.hourly_summary(summaries.archived_traffic(read_readings(spark, tables_dir)))


def backfill_realtime(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START,
                      end: str = BACKFILL_END, log_path: str | None = None) -> DataFrame:
    """Append backfilled 5-minute rows for [start, end) to a log; return them read back."""
    ensure_utc(spark)
    rows = backfill.backfill_realtime_rows(read_readings(spark, tables_dir), start, end)
    log_path = log_path or run_folder(spark, "realtime-log")
    summary_log.append_summary(rows, log_path, rebalance=True)
    return (summary_log.read_summary(spark, log_path, REALTIME_LOG.fieldNames())
            .filter(F.col("batch_id") == F.lit(-1)))


def backfill_hourly(spark: SparkSession, tables_dir: str, start: str = BACKFILL_START,
                    end: str = BACKFILL_END, log_path: str | None = None) -> DataFrame:
    """Append backfilled hourly rows for [start, end) to a log; return them read back."""
    ensure_utc(spark)
    rows = backfill.backfill_hourly_rows(read_readings(spark, tables_dir), start, end)
    log_path = log_path or run_folder(spark, "hourly-log")
    summary_log.append_summary(rows, log_path, rebalance=True)
    return (summary_log.read_summary(spark, log_path, HOURLY_LOG.fieldNames())
            .filter(F.col("batch_id") == F.lit(-1)))


def compact_realtime_log(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the whole 5-minute log into a compacted table; return the table."""
    ensure_utc(spark)
    log = read_realtime_log(spark, tables_dir)
    table = table or run_folder(spark, "realtime-compacted")
    staging = run_folder(spark, "compact-staging")
    summary_log.merge_current_revisions(spark, log, table, staging, current_revision_realtime)
    return summary_log.read_summary(spark, table, REALTIME_LOG.fieldNames())


def publish_readings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish every archived reading as a JSON message to a folder; return the payloads."""
    ensure_utc(spark)
    target = target or run_folder(spark, "published")
    topic.publish_readings(read_readings(spark, tables_dir), target)
    return spark.read.parquet(target).select("payload")


def codec_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every archived reading as a message and decode it back."""
    ensure_utc(spark)
    messages = topic.encode_readings(read_readings(spark, tables_dir))
    return decode.decode_readings(messages, keep=())


def repair_log(spark: SparkSession, messages: DataFrame, log_path: str) -> DataFrame:
    """Append a new revision for every window that the 5-minute log at ``log_path`` lacks or holds short.

    Returns the appended rows; a second repair from the same messages has none.
    """
    ensure_utc(spark)
    log = summary_log.read_summary(spark, log_path, REALTIME_LOG.fieldNames())
    stamp = repair.next_batch_id(log)
    complete = summaries.realtime_summary(decode.traffic_readings(messages, keep=()))
    summary_log.append_summary(repair.repairs(complete, log, stamp), log_path, rebalance=True)
    return (summary_log.read_summary(spark, log_path, REALTIME_LOG.fieldNames())
            .filter(F.col("batch_id") == F.lit(stamp)))


def repair_realtime_log(spark: SparkSession, tables_dir: str, log_path: str | None = None) -> DataFrame:
    """Repair the 5-minute log from the stored messages; return the appended revisions.

    Without ``log_path`` a copy of the stored log is repaired.
    """
    ensure_utc(spark)
    if log_path is None:
        log_path = f"{run_folder(spark, 'repaired-log')}/log"
        summary_log.append_summary(read_realtime_log(spark, tables_dir), log_path, rebalance=True)
    return repair_log(spark, read_messages(spark, tables_dir), log_path)


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of the 5-minute log with the micro-batches it was valid for."""
    ensure_utc(spark)
    return revisions.revision_history(read_realtime_log(spark, tables_dir))


def traffic_forecast(spark: SparkSession, tables_dir: str, at: str = FORECAST_AT) -> DataFrame:
    """Each location's expected hourly traffic for the 24 hours after ``at``."""
    ensure_utc(spark)
    return forecast.traffic_forecast(summaries.archived_traffic(read_readings(spark, tables_dir)), at)


def traffic_with_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's hourly traffic with the temperature last measured there."""
    return weather.with_temperature(readings_hourly_summary(spark, tables_dir), read_readings(spark, tables_dir))


def topic_archive_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Archive every message by broker day; return the archive's manifest, which shows lost records."""
    ensure_utc(spark)
    path = path or f"{run_folder(spark, 'topic-archive')}/messages"
    archive.archive_days(read_messages(spark, tables_dir), path)
    return archive.manifest(archive.read_archive(spark, path))
