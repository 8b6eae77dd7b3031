"""Reading the input tables and keeping intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadpulse.session import run_folder


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    Later steps then start from the files, so they survive lost executors and
    never repeat the work behind them.
    """
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    """Like ``stored``, bucketed by ``key``: a join on it later leaves these rows in place."""
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex[:12]}".replace("-", "_")
    (df.write.bucketBy(parts, key).option("compression", "zstd")
     .option("path", f"{run_folder(spark, name)}/rows").saveAsTable(table))
    return spark.table(table)
