"""Temperatures beside traffic summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.summaries import HOURLY_WINDOW
from roadpulse.schemas import HOURLY_COLUMNS

WEATHER = "weather"


def with_temperature(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """Each hourly row with the temperature last measured at its location before the hour ended.

    ``readings`` are archived readings of all sensor types.  Of several
    measurements at one time the greatest value counts.  Without any, and for a
    NULL location, ``temperature`` and ``measured_at`` are NULL.

    Measurements are reduced to the last one of each hour first, so the window
    over a location holds two rows an hour at most, however many readings it has.
    """
    measured = readings.filter((F.col("sensor_type") == WEATHER) & F.col("reading_ts").isNotNull()
                               & F.col("location").isNotNull() & F.col("value").isNotNull())
    last = (measured.groupBy(F.window("reading_ts", HOURLY_WINDOW).alias("hour"), "location")
            .agg(F.max(F.struct("reading_ts", "value")).alias("last"))
            .select(F.col("hour.end").alias("end_time"), "location", "last"))
    both = hourly.select(*HOURLY_COLUMNS, F.lit(True).alias("is_traffic")).unionByName(last, allowMissingColumns=True)
    so_far = Window.partitionBy("location").orderBy("end_time")
    return (both.withColumn("last", F.max("last").over(so_far)).filter("is_traffic")
            .select(*HOURLY_COLUMNS, F.col("last.value").alias("temperature"),
                    F.col("last.reading_ts").alias("measured_at")))
