"""Summary tables over JDBC.

Connection options (URL, user, password, driver class) always come from the
caller.  Reads and writes use Spark's ``jdbc`` format; a cut-off on
``start_time`` given as a literal is pushed into the database query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_summary_jdbc(df: DataFrame, url: str, table: str, options: dict | None = None,
                        column_types: str | None = None) -> None:
    """Append summary rows to ``table``; ``column_types`` sets DDL types on creation."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def read_summary_jdbc(spark: SparkSession, url: str, table: str, options: dict | None = None,
                      columns: list[str] | None = None) -> DataFrame:
    """Read a summary table back; the caller's filters are pushed down."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(*columns) if columns else df
