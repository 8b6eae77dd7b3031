"""Dashboard views over the summary logs.

The dashboard reads two lookback slices (2 hours of 5-minute rows, 24 hours
of hourly rows), newest first, and derives a latest-per-location snapshot,
network KPI cards, trend series, a detail table, a heat map and record counts.
Every view here is a lazy DataFrame; nothing is collected to the driver except
the list of heat-map slots, which holds at most 1,440 ``HH:mm`` labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.labels import (EXPECTED_LOCATIONS, clock_label, cutoff, one_decimal,
                                        online_status, slot_label)

SHORT_LOOKBACK = "2 hours"
LONG_LOOKBACK = "24 hours"
SNAPSHOT_COLUMNS = ["start_time", "end_time", "location", "avg_traffic_count",
                    "max_traffic_count", "min_traffic_count", "data_points"]
KPI_COLUMNS = ["avg_traffic", "stddev_traffic", "active_locations", "online_status",
               "total_data_points", "last_update"]


def recent(summary: DataFrame, lookback: str = SHORT_LOOKBACK, as_of=None) -> DataFrame:
    """Rows with ``start_time >= as_of - lookback``; no upper bound.

    A window straddling the cut-off is left out and future windows stay.  The
    predicate is on a plain column, so it reaches the Parquet scan, and when
    applied before a revision reduction Catalyst pushes it below the
    aggregate.
    """
    return summary.filter(F.col("start_time") >= cutoff(as_of, lookback))


def newest_first(df: DataFrame) -> DataFrame:
    """Order by start descending, then location ascending with NULL last."""
    return df.orderBy(F.col("start_time").desc(), F.col("location").asc_nulls_last())


def details(recent_rows: DataFrame) -> DataFrame:
    """The detail table: start, location, average, maximum and count."""
    return newest_first(recent_rows).select("start_time", "location", "avg_traffic_count",
                                            "max_traffic_count", "data_points")


def _latest(column: str, order: list[Column]) -> Column:
    """Value of ``column`` from the greatest ``order`` among rows where it is set."""
    c = F.col(column)
    ranked = F.when(c.isNotNull(), F.struct(*order, c.alias("v")))
    return F.max(ranked)["v"].alias(column)


def latest_per_location(recent_rows: DataFrame, columns: list[str] = SNAPSHOT_COLUMNS,
                        tie_break: list[str] | None = None, named_only: bool = True) -> DataFrame:
    """Each location's newest non-NULL value of every column.

    Columns are taken independently, so one row can mix windows.  Rows with a
    NULL location are ignored, or give a row of their own without ``named_only``.  On a current-revision slice a location has
    one row per start time; on a raw log ``tie_break`` orders the revisions
    that share the newest start time (each NULL ranking lowest).
    """
    order = [F.col("start_time")] + [F.col(c) for c in (tie_break or [])]
    aggs = [_latest(c, order) for c in columns if c != "location"]
    rows = recent_rows.filter(F.col("location").isNotNull()) if named_only else recent_rows
    out = rows.groupBy("location").agg(*aggs)
    return out.select(*columns)


def latest_per_location_raw(raw_rows: DataFrame, columns: list[str] = SNAPSHOT_COLUMNS,
                            named_only: bool = True) -> DataFrame:
    """The snapshot over raw revisions: ties go to more data points, then the later batch."""
    return latest_per_location(raw_rows, columns, ["data_points", "batch_id"], named_only)


def network_kpis(latest: DataFrame, expected_locations: int = EXPECTED_LOCATIONS,
                 keep_empty: bool = False) -> DataFrame:
    """The KPI cards over one latest row per location.

    ``stddev_traffic`` is the sample deviation across locations (NULL with
    fewer than two values); ``last_update`` is the newest window start.  A row
    without a location counts for none of them, but shows that the slice has
    data.  An empty snapshot gives no row unless ``keep_empty``.
    """
    out = latest.agg(F.count(F.lit(1)).alias("groups"), *_kpi_columns())
    if not keep_empty:
        out = out.filter(F.col("groups") > 0)
    status = F.when(F.col("groups") > 0,
                    online_status(F.col("active_locations"), expected_locations))
    return out.select("avg_traffic", "stddev_traffic", "active_locations",
                      status.alias("online_status"), "total_data_points", "last_update")


def _kpi_columns() -> list[Column]:
    """The KPIs over the latest rows that have a location."""
    named = F.col("location").isNotNull()
    return [F.avg(F.when(named, F.col("avg_traffic_count"))).alias("avg_traffic"),
            F.stddev_samp(F.when(named, F.col("avg_traffic_count"))).alias("stddev_traffic"),
            F.count("location").alias("active_locations"),
            F.coalesce(F.sum(F.when(named, F.col("data_points"))), F.lit(0).cast("bigint")).alias("total_data_points"),
            F.max(F.when(named, F.col("start_time"))).alias("last_update")]


def kpi_cards(kpis: DataFrame) -> DataFrame:
    """The KPI texts as displayed: one-decimal numbers, status and clock time."""
    return kpis.select(
        one_decimal(F.col("avg_traffic")).alias("avg_label"),
        one_decimal(F.col("stddev_traffic")).alias("stddev_label"),
        F.col("active_locations").cast("string").alias("active_label"),
        F.col("online_status").alias("status"),
        F.col("total_data_points").cast("string").alias("points_label"),
        F.concat(F.lit("Last update: "), clock_label(F.col("last_update"))).alias("last_update_label"))


def record_counts(realtime_slice: DataFrame, hourly_slice: DataFrame) -> DataFrame:
    """One row: the row counts of both slices and whether either has data.

    Both slices are tagged and unioned into a single aggregation, so the row
    comes from one job without joining two results.
    """
    tagged = (realtime_slice.select(F.lit(True).alias("short"))
              .unionByName(hourly_slice.select(F.lit(False).alias("short"))))
    zero = F.lit(0).cast("bigint")
    counts = tagged.agg(F.coalesce(F.count_if(F.col("short")), zero).alias("realtime_records"),
                        F.coalesce(F.count_if(~F.col("short")), zero).alias("hourly_records"))
    return counts.withColumn("has_data",
                             (F.col("realtime_records") > 0) | (F.col("hourly_records") > 0))


def _heat_cells(recent_rows: DataFrame) -> DataFrame:
    kept = recent_rows.filter(F.col("location").isNotNull() & F.col("avg_traffic_count").isNotNull())
    return kept.select("location", slot_label(F.col("start_time")).alias("slot"), "avg_traffic_count")


def heatmap_slots(recent_rows: DataFrame) -> list[str]:
    """The observed ``HH:mm`` slots in label order (at most 1,440)."""
    cells = _heat_cells(recent_rows)
    return [r["slot"] for r in cells.select("slot").distinct().orderBy("slot").collect()]


def heatmap_wide(recent_rows: DataFrame, slots: list[str] | None = None) -> DataFrame:
    """Location × slot matrix: one row per location, one column per slot.

    A cell is the mean of the averages in it, or 0 where a location has no
    value (zero means no data, not no cars).  Only rows with a location and an
    average count.  Passing ``slots`` fixes the columns and skips the slot
    discovery job; otherwise the observed slots become the columns.
    """
    if slots is None:
        slots = heatmap_slots(recent_rows)
    cells = _heat_cells(recent_rows)
    wide = cells.groupBy("location").pivot("slot", slots).agg(F.avg("avg_traffic_count"))
    return wide.na.fill(0.0, subset=slots) if slots else wide


def heatmap_long(recent_rows: DataFrame, slots: list[str] | None = None) -> DataFrame:
    """The heat map in long form: every observed location × slot pair, zero-filled."""
    if slots is None:
        slots = heatmap_slots(recent_rows)
    if not slots:
        return _heat_cells(recent_rows).select("location", "slot", "avg_traffic_count").limit(0)
    wide = heatmap_wide(recent_rows, slots)
    return wide.unpivot(["location"], slots, "slot", "avg_traffic_count")


def trend_series(recent_rows: DataFrame, value: str = "avg_traffic_count") -> DataFrame:
    """Per location (NULL its own row), the (start_time, value) series in time order.

    The slice bounds each series to the windows of its lookback.
    """
    point = F.struct(F.col("start_time"), F.col(value).alias(value))
    return recent_rows.groupBy("location").agg(F.sort_array(F.collect_list(point)).alias("series"))


def offline_locations(current_rows: DataFrame, lookback: str = SHORT_LOOKBACK,
                      as_of=None) -> DataFrame:
    """Locations seen before the cut-off and silent since, with their last start."""
    last = (current_rows.filter(F.col("location").isNotNull())
                        .groupBy("location").agg(F.max("start_time").alias("last_seen")))
    return last.filter(F.col("last_seen") < cutoff(as_of, lookback))


def kpi_timeline(current_rows: DataFrame, first_as_of: str, last_as_of: str,
                 lookback_hours: int = 2,
                 expected_locations: int = EXPECTED_LOCATIONS) -> DataFrame:
    """The KPI cards replayed as of every hour, each over [as_of - lookback, as_of).

    A row at ``start_time`` s falls into the slices of the ``lookback_hours``
    hourly ``as_of`` values in (s, s + lookback], so each row is repeated that
    many times, tagged with its ``as_of``; then the snapshot and the KPIs are
    grouped by ``as_of``.  The work stays linear in the log.
    """
    start = F.col("start_time")
    first_hour = F.date_trunc("hour", start) + F.expr("INTERVAL 1 HOUR")
    offsets = F.array(*[F.lit(k) for k in range(lookback_hours)])
    tagged = (current_rows
              .withColumn("k", F.explode(offsets))
              .withColumn("as_of", first_hour + F.make_dt_interval(hours=F.col("k")))
              .filter((F.col("as_of") >= F.to_timestamp(F.lit(first_as_of)))
                      & (F.col("as_of") <= F.to_timestamp(F.lit(last_as_of)))))
    aggs = [_latest(c, [start]) for c in ["start_time", "avg_traffic_count", "data_points"]]
    latest = tagged.groupBy("as_of", "location").agg(*aggs)
    kpis = latest.groupBy("as_of").agg(*_kpi_columns())
    return kpis.select("as_of", "avg_traffic", "stddev_traffic", "active_locations",
                       online_status(F.col("active_locations"), expected_locations).alias("online_status"),
                       "total_data_points", "last_update")
