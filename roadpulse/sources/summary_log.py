"""Summary logs kept as Parquet folders.

The revision logs are append-only and partitioned by the UTC date of the
window start, so a lookback slice prunes whole partitions.  The compacted
table holds one current row per (start, location) and is maintained by merge:
only the dates a batch touches are rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.revisions import current_revision_realtime

DAY = "day"


def with_day(df: DataFrame) -> DataFrame:
    """Add the partition column: the UTC date of ``start_time``."""
    return df.withColumn(DAY, F.to_date("start_time"))


def append_summary(df: DataFrame, path: str, rebalance: bool = False) -> None:
    """Append summary rows to a date-partitioned Parquet log.

    ``rebalance`` groups rows by date first (Spark's ``rebalance`` hint, which
    AQE sizes: small dates merge, large ones split), keeping files few.
    """
    rows = with_day(df)
    if rebalance:
        rows = rows.hint("rebalance", DAY)
    rows.write.mode("append").partitionBy(DAY).parquet(path)


def read_summary(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a summary log written by :func:`append_summary`, without the partition column."""
    df = spark.read.parquet(path)
    keep = columns or [c for c in df.columns if c != DAY]
    return df.select(*keep)


def read_summary_since(spark: SparkSession, path: str, since, columns: list[str] | None = None) -> DataFrame:
    """Log rows with ``start_time >= since``, pruning partitions older than that date."""
    df = spark.read.parquet(path)
    since_col = F.to_timestamp(F.lit(since)) if isinstance(since, str) else since
    df = df.filter((F.col(DAY) >= F.to_date(since_col)) & (F.col("start_time") >= since_col))
    keep = columns or [c for c in df.columns if c != DAY]
    return df.select(*keep)


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or ``None`` when nothing has been written there yet.

    Only a missing folder, or one without data files, counts as nothing; any
    other failure to read is raised.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    files = fs.listFiles(folder, True)
    while files.hasNext():
        if not files.next().getPath().getName().startswith(("_", ".")):
            return spark.read.parquet(path)
    return None


def merge_current_revisions(spark: SparkSession, updates: DataFrame, table: str, staging_root: str,
                            reduce=current_revision_realtime) -> None:
    """Upsert ``updates`` into the compacted table at ``table``.

    A stored row is replaced only when an update outranks it (``reduce``
    picks the current revision of the stored and updated rows together), so
    merging the same rows again changes nothing and any order or split of the
    log merges to the same table.  Only the dates the updates touch are read
    and rewritten: the merged dates are first written to a staging folder
    (which cuts the read-then-overwrite cycle), then swapped in with dynamic
    partition overwrite.
    """
    updates = with_day(updates)
    stored = read_if_exists(spark, table)
    has_table = stored is not None

    if has_table:
        # One value for each date; as literals they prune the table's partitions.
        touched = [r[DAY] for r in updates.select(DAY).distinct().collect()]
        stored_touched = stored.filter(F.col(DAY).isin(touched))
        combined = stored_touched.unionByName(updates.select(*stored.columns))
    else:
        combined = updates
    merged = with_day(reduce(combined.drop(DAY)))

    staging = f"{staging_root.rstrip('/')}/merge-{uuid.uuid4().hex[:12]}"
    merged.write.mode("overwrite").partitionBy(DAY).parquet(staging)
    staged = spark.read.parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(DAY).parquet(table))
    _remove_own_folder(spark, staging)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created (through Hadoop, so any file system works)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
