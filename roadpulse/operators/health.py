"""Sensor-health, reconciliation and stream audit reports."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.labels import day_part, day_part_baseline, tumbling_start
from roadpulse.session import checkpoint_root, run_folder

WINDOWS_PER_DAY = 288


def window_coverage(current_rows: DataFrame) -> DataFrame:
    """Per location and UTC day: windows holding data, empty windows, coverage.

    Current revisions have one row per (start, location), so counting rows
    with data equals counting their distinct starts, without a distinct
    aggregate.
    """
    rows = current_rows.filter(F.col("location").isNotNull())
    zero = F.lit(0).cast("bigint")
    out = rows.groupBy("location", F.to_date("start_time").alias("day")).agg(
        F.coalesce(F.count_if(F.col("data_points") > 0), zero).alias("windows_with_data"),
        F.coalesce(F.count_if(F.col("data_points") == 0), zero).alias("empty_windows"))
    return out.withColumn("coverage", F.col("windows_with_data") / F.lit(float(WINDOWS_PER_DAY)))


def day_part_tags(current_rows: DataFrame) -> DataFrame:
    """Each current 5-minute window with its day part and the band's baseline."""
    start = F.col("start_time")
    return current_rows.select("start_time", "location", "avg_traffic_count",
                               day_part(start).alias("day_part"),
                               day_part_baseline(start).alias("baseline"))


def day_part_profile(current_hourly: DataFrame) -> DataFrame:
    """Mean hourly traffic per location and day part, against the baseline."""
    rows = current_hourly.filter(F.col("location").isNotNull()
                                 & F.col("avg_traffic_count").isNotNull())
    start = F.col("start_time")
    out = rows.groupBy("location", day_part(start).alias("day_part"),
                       day_part_baseline(start).alias("baseline")).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("avg_traffic_count").alias("mean_avg"))
    return out.withColumn("deviation", F.col("mean_avg") - F.col("baseline"))


def sensor_gaps(current_rows: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Silences per location: runs of missing windows between two windows with data.

    One row per gap: the end of the last window with data before it
    (``silent_from``), the start of the next one (``silent_until``) and the
    number of whole windows missing between them.  Windows with
    ``data_points`` 0 count as silent.  The window function is partitioned by
    location over current 5-minute rows, whose number per location follows
    the time span, not the location's reading volume.
    """
    rows = current_rows.filter(F.col("location").isNotNull() & (F.col("data_points") > 0)).select(
        "location", "start_time", "end_time")
    previous = F.lag("end_time").over(Window.partitionBy("location").orderBy("start_time"))
    gaps = rows.withColumn("silent_from", previous).filter(F.col("silent_from") < F.col("start_time"))
    missing = F.floor((F.unix_seconds(F.col("start_time")) - F.unix_seconds(F.col("silent_from")))
                      / F.lit(60 * window_minutes)).cast("bigint")
    return gaps.select("location", "silent_from", F.col("start_time").alias("silent_until"),
                       missing.alias("missing_windows"))


def congestion_windows(current_rows: DataFrame, factor: float = 1.5) -> DataFrame:
    """Current 5-minute windows whose mean runs at least ``factor`` times their band's baseline.

    The baseline comes from the day part of the window start, so a busy night
    window stands out as much as a jammed rush hour.  A narrow filter over the
    current revisions; nothing is shuffled beyond the revision reduction.
    """
    start = F.col("start_time")
    tagged = current_rows.filter(F.col("location").isNotNull() & F.col("avg_traffic_count").isNotNull()).select(
        "start_time", "location", "avg_traffic_count", "data_points",
        day_part(start).alias("day_part"), day_part_baseline(start).alias("baseline"))
    ratio = F.col("avg_traffic_count") / F.col("baseline")
    return tagged.withColumn("load_ratio", ratio).filter(F.col("load_ratio") >= F.lit(factor))


def busiest_hours(current_hourly: DataFrame, top: int = 3) -> DataFrame:
    """Each location's ``top`` hours of the day (UTC) by mean hourly traffic.

    Hours are first reduced to one row per (location, hour of day), at most
    24 per location, so the ranking window sorts tiny groups even for a hot
    location.  Ties rank by the earlier hour.
    """
    rows = current_hourly.filter(F.col("location").isNotNull() & F.col("avg_traffic_count").isNotNull())
    per_hour = rows.groupBy("location", F.hour("start_time").alias("hour_of_day")).agg(
        F.avg("avg_traffic_count").alias("mean_avg"), F.count(F.lit(1)).alias("hours"))
    rank = F.row_number().over(Window.partitionBy("location").orderBy(F.desc("mean_avg"), "hour_of_day"))
    return per_hour.withColumn("rank", rank).filter(F.col("rank") <= top)


def summary_reconciliation(current_hourly: DataFrame, current_realtime: DataFrame) -> DataFrame:
    """Each current hourly mean beside the count-weighted mean of its 5-minute rows.

    An hourly row covers [start_time, end_time).  It is expanded into the
    clock hours that interval touches (one for an hour-aligned row) and
    equi-joined with the 5-minute rows on (location, clock hour of their
    start); the interval test runs after that join.  Each log is reduced to
    its current revision once, and the join moves one row per window.
    """
    hourly = current_hourly.filter(F.col("location").isNotNull()
                                   & F.col("avg_traffic_count").isNotNull())
    hours = F.sequence(F.date_trunc("hour", "start_time"),
                       F.date_trunc("hour", F.col("end_time") - F.expr("INTERVAL 1 MICROSECOND")),
                       F.expr("INTERVAL 1 HOUR"))
    spans = hourly.select("start_time", "end_time", "location",
                          F.col("avg_traffic_count").alias("hourly_avg"), F.explode(hours).alias("hour"))
    five = (current_realtime.filter(F.col("location").isNotNull() & (F.col("data_points") > 0))
                            .select(F.col("location").alias("f_location"),
                                    F.date_trunc("hour", "start_time").alias("f_hour"),
                                    F.col("start_time").alias("f_start"), "data_points",
                                    (F.col("avg_traffic_count") * F.col("data_points")).alias("f_weighted")))
    matched = spans.join(
        five,
        (spans.location == five.f_location) & (spans.hour == five.f_hour)
        & (five.f_start >= spans.start_time) & (five.f_start < spans.end_time),
        "left")
    zero = F.lit(0).cast("bigint")
    per_hour = matched.groupBy("start_time", "location", "hourly_avg").agg(
        F.coalesce(F.sum("data_points"), zero).alias("realtime_points"),
        F.sum("f_weighted").alias("weighted"))
    weighted_avg = F.when(F.col("realtime_points") > 0, F.col("weighted") / F.col("realtime_points"))
    return per_hour.select("start_time", "location", "hourly_avg",
                           weighted_avg.alias("realtime_weighted_avg"), "realtime_points",
                           (F.col("hourly_avg") - weighted_avg).alias("diff"))


def lag_seconds(broker_ts: str = "broker_ts", event_ts: str = "timestamp"):
    """Broker time minus event time, in seconds (negative when the clock runs ahead)."""
    return (F.unix_micros(F.col(broker_ts)) - F.unix_micros(F.col(event_ts))) / F.lit(1e6)


def arrival_lag_quantiles(usable: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p95/p99 arrival lag per location (NULL its own row).

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot
    location is summarised in every task before the shuffle; the rank error is
    at most 1/``accuracy`` of the location's readings.
    """
    lag = lag_seconds()
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    out = usable.groupBy("location").agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return out.select("location", "readings", F.col("q")[0].alias("lag_p50"),
                      F.col("q")[1].alias("lag_p95"), F.col("q")[2].alias("lag_p99"))


def approx_active_locations(usable: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting locations per UTC day (HyperLogLog++).

    At ``rsd`` 0.01 the sketch has 16,384 registers: its standard error is
    1%, and for small daily counts, where one register collision is a large
    share, collisions stay rare (a 4,096-register sketch was 3.3% off on a
    day of 61 locations).  Each task keeps one sketch per day, so the shuffle
    carries sketches, not locations.
    """
    rows = usable.filter(F.col("location").isNotNull())
    return rows.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("location", rsd).alias("distinct_locations"),
        F.count(F.lit(1)).alias("readings"))


def ingest_rate_by_hour(messages: DataFrame) -> DataFrame:
    """Messages, payload bytes and offset range per topic partition and broker hour."""
    size = F.coalesce(F.length("payload"), F.lit(0)).cast("bigint")
    return messages.groupBy("topic_partition", F.date_trunc("hour", "broker_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(size).alias("payload_bytes"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"))


def _exclusive_running_max(columns: dict[str, str]):
    """Per partition, in row order: the greatest value of each column among earlier rows (NULLs skipped)."""
    def run(batches):
        carried = dict.fromkeys(columns)
        for pdf in batches:
            found = {}
            for value, out in columns.items():
                v, carry = pdf[value].astype("Int64"), carried[value]
                prior = v.cummax().ffill().shift(1)
                if carry is not None:
                    prior = prior.fillna(carry).clip(lower=carry)
                top = v.max()
                if top is not pd.NA:
                    carried[value] = int(top) if carry is None else max(carry, int(top))
                found[out] = prior
            yield pdf.assign(**found)
    return run


def prior_maxima_in_arrival_order(rows: DataFrame, values: dict[str, Column], arrival: list[str],
                                  partitions: int | None = None) -> DataFrame:
    """Add running maxima: for each name, the greatest value among rows arriving strictly earlier.

    ``values`` names timestamp columns.  A running maximum over one global order
    would put every row in one task, and slicing arrival time into buckets fails
    when one bucket holds a large share of the rows (a burst, a replayed
    backlog).  Rows are instead range partitioned on the arrival key, which is
    unique (``msg_id`` breaks ties), so partitions balance whatever the time
    skew; each is sorted and checkpointed to the session's checkpoint folder,
    which fixes partitions and order for the two passes that follow.  One pass
    takes each partition's maxima; a window over those (one row per partition)
    gives the maxima of all earlier partitions.  The other pass computes the
    exclusive running maxima inside each partition in arrival order; that
    sequential scan is the one step Spark's operators cannot express without a
    shuffle, so it runs in ``mapInPandas`` over Arrow batches.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *[F.col(c) for c in arrival])
    keyed = ranged.select("*", *[F.unix_micros(value).alias(f"_v_{name}") for name, value in values.items()])
    ordered = (keyed.sortWithinPartitions(*arrival)
                    .withColumn("_part", F.spark_partition_id())
                    .checkpoint(eager=True))

    schema = T.StructType(ordered.schema.fields + [T.StructField(f"_in_{name}", T.LongType()) for name in values])
    ranked = ordered.mapInPandas(_exclusive_running_max({f"_v_{name}": f"_in_{name}" for name in values}), schema)

    per_part = ordered.groupBy("_part").agg(*[F.max(f"_v_{name}").alias(f"_max_{name}") for name in values])
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("_part", *[F.max(f"_max_{name}").over(earlier).alias(f"_before_{name}") for name in values])
    # One row per partition: a proven bound for the broadcast.
    out = ranked.join(F.broadcast(before), "_part", "left")
    return out.select(*rows.columns, *[
        F.timestamp_micros(F.greatest(f"_before_{name}", f"_in_{name}")).alias(name) for name in values])


def prior_max_in_arrival_order(rows: DataFrame, value: str, arrival: list[str],
                               partitions: int | None = None) -> DataFrame:
    """Add ``prior_max``: the greatest ``value`` among rows arriving strictly earlier."""
    return prior_maxima_in_arrival_order(rows, {"prior_max": F.col(value)}, arrival, partitions)


def _late_flags(short_window: str, short_delay: str, long_window: str, long_delay: str, prior_max: str = "prior_max"):
    m = F.col(prior_max)
    ts = F.col("timestamp")
    short_end = tumbling_start(ts, short_window) + F.expr(f"INTERVAL {short_window}")
    long_end = tumbling_start(ts, long_window) + F.expr(f"INTERVAL {long_window}")
    late_short = m.isNotNull() & (short_end <= m - F.expr(f"INTERVAL {short_delay}"))
    late_long = m.isNotNull() & (long_end <= m - F.expr(f"INTERVAL {long_delay}"))
    return late_short, late_long


def late_readings(usable: DataFrame, short_window: str = "5 minutes", short_delay: str = "10 minutes",
                  long_window: str = "1 hour", long_delay: str = "1 hour") -> DataFrame:
    """The readings behind :func:`late_data_audit`: each usable reading that is late.

    One row per reading late under either watermark, with the watermark
    input it met (``prior_max``, the greatest earlier event time) and both flags.
    """
    with_max = prior_max_in_arrival_order(usable, "timestamp", ["broker_ts", "msg_id"])
    late_short, late_long = _late_flags(short_window, short_delay, long_window, long_delay)
    return (with_max.select("msg_id", "broker_ts", "timestamp", "location", "prior_max",
                            late_short.alias("late_5min"), late_long.alias("late_hourly"))
                    .filter(F.col("late_5min") | F.col("late_hourly")))


def location_load_share(usable: DataFrame) -> DataFrame:
    """Each location's share of the day's usable traffic readings (UTC event day).

    Sizes partitions and salting for hot intersections: a location holding a
    large share of a day shows here first.  The day totals come from a window
    over the (small) per-location-day counts, not over the readings.
    """
    per_location = usable.groupBy(F.to_date("timestamp").alias("day"), "location").agg(
        F.count(F.lit(1)).alias("readings"))
    day_total = F.sum("readings").over(Window.partitionBy("day"))
    return (per_location.withColumn("day_readings", day_total)
                        .withColumn("share", F.col("readings") / F.col("day_readings")))


def sensor_type_mix(decoded: DataFrame) -> DataFrame:
    """Messages per broker day and decoded sensor type, exactly as sent.

    ``decoded`` holds ``broker_ts`` and the decoded fields; NULL (missing or
    undecodable) and wrong-case types are their own rows, so producer
    mistakes show beside the traffic counts.
    """
    return decoded.groupBy(F.to_date("broker_ts").alias("day"), "sensor_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("timestamp").alias("with_timestamp"),
        F.count("value").alias("with_value"))


def late_data_audit(usable: DataFrame, short_window: str = "5 minutes", short_delay: str = "10 minutes",
                    long_window: str = "1 hour", long_delay: str = "1 hour") -> DataFrame:
    """Per location, readings that would arrive after their window closed.

    ``usable`` needs ``msg_id``, ``broker_ts``, ``timestamp`` and ``location``.
    The watermark a row meets is the greatest event time among rows that
    arrived strictly earlier (by broker time, then message id), minus the
    delay; a row is late when its window ends at or before it.  This is the
    ideal watermark, independent of micro-batch timing.
    """
    with_max = prior_max_in_arrival_order(usable, "timestamp", ["broker_ts", "msg_id"])
    late_short, late_long = _late_flags(short_window, short_delay, long_window, long_delay)
    zero = F.lit(0).cast("bigint")
    return with_max.groupBy("location").agg(
        F.count(F.lit(1)).alias("readings"),
        F.coalesce(F.count_if(late_short), zero).alias("late_5min"),
        F.coalesce(F.count_if(late_long), zero).alias("late_hourly"))


def fast_clock_losses(usable: DataFrame, short_window: str = "5 minutes", short_delay: str = "10 minutes",
                      long_window: str = "1 hour", long_delay: str = "1 hour") -> DataFrame:
    """Locations whose clocks run ahead, and the readings that others lose by it.

    ``usable`` needs ``msg_id``, ``broker_ts``, ``timestamp`` and ``location``.
    An event time ahead of its arrival moves the watermark too far and closes
    every location's windows early.  A reading is lost to a fast clock if it
    comes too late for the watermark as it is, but not for the one that would
    stand if no event time were later than its arrival.  The loss is charged to
    the location whose reading set the watermark first.  ``max_lead_seconds`` is
    how far ahead the readings were that did so.

    Only lost readings are matched with those that set a watermark, and they are
    first counted for each watermark.
    """
    seen = prior_maxima_in_arrival_order(
        usable, {"prior_max": F.col("timestamp"), "honest_max": F.least("timestamp", "broker_ts")}, ["broker_ts", "msg_id"])
    windows = (short_window, short_delay, long_window, long_delay)
    lost = [late & ~honest for late, honest in zip(_late_flags(*windows), _late_flags(*windows, "honest_max"))]
    sets = F.col("prior_max").isNull() | (F.col("timestamp") > F.col("prior_max"))
    path = f"{run_folder(usable.sparkSession, 'clocks')}/rows"
    (seen.select("prior_max", "timestamp", "location", lag_seconds().alias("lag"), lost[0].alias("short"), lost[1].alias("long"),
                 sets.alias("sets")).filter("short or long or sets").write.parquet(path))
    marked = usable.sparkSession.read.parquet(path)
    charges = (marked.filter("short or long").groupBy("prior_max")
               .agg(F.count_if("short").alias("lost_5min"), F.count_if("long").alias("lost_hourly")))
    setters = marked.filter("sets").select(F.col("timestamp").alias("prior_max"), "location", "lag")
    return charges.join(setters, "prior_max").groupBy("location").agg(
        F.sum("lost_5min").alias("lost_5min"), F.sum("lost_hourly").alias("lost_hourly"),
        (-F.min("lag")).alias("max_lead_seconds"))
