"""Incidents: stretches of time in which a location's traffic is far from its usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def traffic_incidents(current_rows: DataFrame, threshold: float = 20.0) -> DataFrame:
    """One row per incident over the current 5-minute rows.

    The usual level of a window is the median average of its location at the
    same UTC hour of day.  A window deviates if it lies more than ``threshold``
    cars per minute above (``high``) or below it (``low``).  Such windows of a
    location that follow each other without a gap make one incident.  Rows
    without location or average are left out.
    """
    rows = (current_rows.filter(F.col("location").isNotNull() & F.col("avg_traffic_count").isNotNull())
            .select("location", "start_time", "avg_traffic_count", F.hour("start_time").alias("hour")))
    usual = rows.groupBy("location", "hour").agg(F.median("avg_traffic_count").alias("usual"))
    apart = (rows.join(usual, ["location", "hour"])
             .withColumn("deviation", F.col("avg_traffic_count") - F.col("usual"))
             .filter(F.abs("deviation") > threshold)
             .withColumn("direction", F.when(F.col("deviation") > 0, "high").otherwise("low")))
    order = Window.partitionBy("location", "direction").orderBy("start_time")
    length = F.expr("INTERVAL 5 MINUTES")
    follows = F.coalesce(F.col("start_time") <= F.lag("start_time").over(order) + length, F.lit(False))
    numbered = (apart.withColumn("first", (~follows).cast("int"))
                .withColumn("incident", F.sum("first").over(order)))
    return numbered.groupBy("location", "direction", "incident").agg(
        F.min("start_time").alias("start_time"), (F.max("start_time") + length).alias("end_time"),
        F.count("*").alias("windows"), F.max_by("deviation", F.abs("deviation")).alias("peak_deviation")).drop("incident")
