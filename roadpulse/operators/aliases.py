"""Location texts that name one place in several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def place_key(location: Column) -> Column:
    """Equal for texts that differ only in case or in spaces at their ends."""
    return F.lower(F.trim(location))


def location_aliases(usable: DataFrame) -> DataFrame:
    """Each spelling that is not its location's name, the name, and its number of readings.

    The name is the spelling with the most readings; among equals, the smallest
    in byte order.  Readings are counted before anything is compared, so the
    comparison sees each spelling once.
    """
    texts = usable.filter(F.col("location").isNotNull()).groupBy("location").agg(F.count("*").alias("readings"))
    best_first = Window.partitionBy(place_key(F.col("location"))).orderBy(F.desc("readings"), "location")
    return (texts.select(F.col("location").alias("alias"), F.first("location").over(best_first).alias("location"), "readings")
            .filter(F.col("alias") != F.col("location")))


def with_one_spelling(readings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Readings with every alias replaced by its location's name."""
    names = aliases.select(F.col("alias").alias("_alias"), F.col("location").alias("_name"))
    return (readings.join(names, F.col("location") == F.col("_alias"), "left")
            .withColumn("location", F.coalesce("_name", "location")).drop("_alias", "_name"))
