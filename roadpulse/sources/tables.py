"""Reading the stored tables by name from a folder of Parquet tables.

A read error (a missing folder, a bad file) raises; it is never turned into
an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "sensor_messages"
READINGS = "sensor_readings"
REALTIME_LOG = "realtime_summary_log"
HOURLY_LOG = "hourly_summary_log"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READINGS)


def read_realtime_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REALTIME_LOG)


def read_hourly_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HOURLY_LOG)
