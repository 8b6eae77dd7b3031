"""A forecast of hourly traffic from past readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def traffic_forecast(readings: DataFrame, at: str, hours: int = 24, level_weight: float = 20.0,
                     pattern_weight: float = 50.0) -> DataFrame:
    """The expected mean value of every location for each of the ``hours`` after ``at``.

    ``readings``: ``timestamp``, ``location`` and ``value``; only those before
    ``at`` with all three are learned from.  A prediction adds three parts:

    - the whole network's mean for that hour of day,
    - how far the location lies above or below it on the whole,
    - how far it does so at that hour.

    The last two are drawn towards zero as if ``level_weight`` and
    ``pattern_weight`` further readings had shown no difference, so a location
    with few readings follows the network.  One pass reduces the readings to 24
    rows a location, and everything else is computed from those.
    """
    start = F.to_timestamp(F.lit(at))
    past = readings.filter((F.col("timestamp") < start) & F.col("location").isNotNull() & F.col("value").isNotNull())
    per_hour = past.groupBy("location", F.hour("timestamp").alias("hour")).agg(
        F.count("*").alias("n"), F.sum("value").alias("total"))
    # One row for each hour of the day.
    network = F.broadcast(per_hour.groupBy("hour").agg((F.sum("total") / F.sum("n")).alias("usual")))
    known = per_hour.join(network, "hour").withColumn("above", F.col("total") - F.col("n") * F.col("usual"))
    found = F.struct("hour", "n", "above")
    places = known.groupBy("location").agg(
        (F.sum("above") / (F.sum("n") + level_weight)).alias("level"), (F.sum("total") / F.sum("n")).alias("mean"),
        F.collect_list(found).alias("found"))

    steps = F.sequence(F.lit(0), F.lit(hours - 1))
    ahead = places.select("location", "level", "mean", "found", F.explode(steps).alias("step")).withColumn(
        "start_time", F.date_trunc("hour", start) + F.make_dt_interval(hours=F.col("step"))).withColumn(
        "hour", F.hour("start_time"))
    own = F.get(F.filter("found", lambda x: x["hour"] == F.col("hour")), 0)
    pattern = F.coalesce((own["above"] - own["n"] * F.col("level")) / (own["n"] + pattern_weight), F.lit(0.0))
    # An hour of day that nobody has readings for gets the location's own mean.
    predicted = F.coalesce(F.col("usual") + F.col("level") + pattern, "mean")
    return ahead.join(network, "hour", "left").select("location", "start_time", predicted.alias("predicted"))
