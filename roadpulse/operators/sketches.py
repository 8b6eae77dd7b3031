"""Small daily summaries of the message stream that can be merged over any days.

A day's row holds the exact number of readings, a HyperLogLog sketch of the
locations and a KLL sketch of the arrival lags.  Merged sketches are as good as
ones over all messages of those days, and a location counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.health import lag_seconds

DAY_SKETCHES = "day date, readings bigint, locations binary, lags binary"

#: 2^14 registers: a standard error of 0.8% of the locations.
LOCATION_BITS = 14
#: A rank error of about 0.2% of the readings.
LAG_SIZE = 1600


def day_sketches(usable: DataFrame) -> DataFrame:
    """One row for each UTC date of ``broker_ts``, from readings with ``broker_ts``, ``timestamp`` and ``location``."""
    return usable.groupBy(F.to_date("broker_ts").alias("day")).agg(
        F.count("*").alias("readings"), F.hll_sketch_agg("location", LOCATION_BITS).alias("locations"),
        F.kll_sketch_agg_double(lag_seconds(), LAG_SIZE).alias("lags"))


def store_day_sketches(usable: DataFrame, path: str) -> None:
    """Summarise the days of ``usable`` and store each in a partition of its own.

    A day that is stored again replaces itself; the others stay untouched.  So
    ``usable`` must hold whole days.
    """
    (day_sketches(usable).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def read_day_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAY_SKETCHES).parquet(path)


def range_figures(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Readings, distinct locations and lag percentiles of the ``days`` that end with each stored day."""
    ends = sketches.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")).withColumn(
        "day", F.date_add("day", F.col("later")))
    merged = ends.groupBy("day").agg(
        F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("distinct_locations"),
        F.kll_merge_agg_double("lags", LAG_SIZE).alias("lags"))
    lag = lambda p: F.kll_sketch_get_quantile_double("lags", F.lit(p))
    return merged.join(sketches.select("day"), "day", "left_semi").select(
        "day", "readings", "distinct_locations", lag(0.5).alias("lag_p50"), lag(0.95).alias("lag_p95"), lag(0.99).alias("lag_p99"))
