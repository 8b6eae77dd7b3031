"""The dashboard's views and reports over the stored summary logs.

``as_of`` fixes the dashboard clock so results are repeatable; the default is
the end of the stored logs' span.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import health, incidents, revisions, views
from roadpulse.schemas import HOURLY_COLUMNS, REALTIME_COLUMNS
from roadpulse.session import ensure_utc, run_folder
from roadpulse.sources.tables import read_hourly_log, read_realtime_log

AS_OF = "2026-03-16 00:00:00"
TIMELINE_FIRST = "2026-03-02 01:00:00"
TIMELINE_LAST = "2026-03-16 00:00:00"


def _realtime_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_realtime_log(spark, tables_dir)


def _hourly_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_hourly_log(spark, tables_dir)


def realtime_slice(log: DataFrame, as_of=AS_OF) -> DataFrame:
    """Current 5-minute revisions of the last 2 hours (cut-off before the reduction)."""
    return revisions.current_revision_realtime(views.recent(log, views.SHORT_LOOKBACK, as_of))


def hourly_slice(log: DataFrame, as_of=AS_OF) -> DataFrame:
    """Current hourly revisions of the last 24 hours."""
    return revisions.current_revision_hourly(views.recent(log, views.LONG_LOOKBACK, as_of))


def current_revision_realtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.current_revision_realtime(_realtime_log(spark, tables_dir))


def current_revision_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.current_revision_hourly(_hourly_log(spark, tables_dir))


def recent_realtime(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    rows = realtime_slice(_realtime_log(spark, tables_dir), as_of)
    return views.newest_first(rows.select(*REALTIME_COLUMNS))


def recent_realtime_raw(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    rows = views.recent(_realtime_log(spark, tables_dir), views.SHORT_LOOKBACK, as_of)
    return views.newest_first(rows.select(*REALTIME_COLUMNS, "batch_id"))


def recent_hourly(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    rows = hourly_slice(_hourly_log(spark, tables_dir), as_of)
    return views.newest_first(rows.select(*HOURLY_COLUMNS))


def recent_hourly_raw(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    rows = views.recent(_hourly_log(spark, tables_dir), views.LONG_LOOKBACK, as_of)
    return views.newest_first(rows.select(*HOURLY_COLUMNS, "batch_id"))


def details(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return views.details(realtime_slice(_realtime_log(spark, tables_dir), as_of))


def latest_per_location(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return views.latest_per_location(realtime_slice(_realtime_log(spark, tables_dir), as_of))


def latest_per_location_raw(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    rows = views.recent(_realtime_log(spark, tables_dir), views.SHORT_LOOKBACK, as_of)
    return views.latest_per_location_raw(rows)


def network_kpis(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    latest = views.latest_per_location(realtime_slice(_realtime_log(spark, tables_dir), as_of), named_only=False)
    return views.network_kpis(latest)


def network_kpis_raw(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    rows = views.recent(_realtime_log(spark, tables_dir), views.SHORT_LOOKBACK, as_of)
    return views.network_kpis(views.latest_per_location_raw(rows, named_only=False))


def kpi_cards(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return views.kpi_cards(network_kpis(spark, tables_dir, as_of))


def record_counts(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return views.record_counts(realtime_slice(_realtime_log(spark, tables_dir), as_of),
                               hourly_slice(_hourly_log(spark, tables_dir), as_of))


def record_counts_raw(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return views.record_counts(
        views.recent(_realtime_log(spark, tables_dir), views.SHORT_LOOKBACK, as_of),
        views.recent(_hourly_log(spark, tables_dir), views.LONG_LOOKBACK, as_of))


def heatmap_long(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return views.heatmap_long(realtime_slice(_realtime_log(spark, tables_dir), as_of))


def heatmap_long_raw(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    rows = views.recent(_realtime_log(spark, tables_dir), views.SHORT_LOOKBACK, as_of)
    return views.heatmap_long(rows)


def heatmap_wide(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return views.heatmap_wide(realtime_slice(_realtime_log(spark, tables_dir), as_of))


def realtime_trend(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return views.trend_series(realtime_slice(_realtime_log(spark, tables_dir), as_of))


def hourly_trend(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    return views.trend_series(hourly_slice(_hourly_log(spark, tables_dir), as_of))


def offline_locations(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    current = revisions.current_revision_realtime(_realtime_log(spark, tables_dir))
    return views.offline_locations(current, views.SHORT_LOOKBACK, as_of)


def kpi_timeline(spark: SparkSession, tables_dir: str, first_as_of: str = TIMELINE_FIRST,
                 last_as_of: str = TIMELINE_LAST) -> DataFrame:
    current = revisions.current_revision_realtime(_realtime_log(spark, tables_dir))
    return views.kpi_timeline(current, first_as_of, last_as_of)


def window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.window_coverage(revisions.current_revision_realtime(_realtime_log(spark, tables_dir)))


def day_part_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.day_part_tags(revisions.current_revision_realtime(_realtime_log(spark, tables_dir)))


def day_part_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.day_part_profile(revisions.current_revision_hourly(_hourly_log(spark, tables_dir)))


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.summary_reconciliation(
        revisions.current_revision_hourly(_hourly_log(spark, tables_dir)),
        revisions.current_revision_realtime(_realtime_log(spark, tables_dir)))


def sensor_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's silences between 5-minute windows with data."""
    return health.sensor_gaps(revisions.current_revision_realtime(_realtime_log(spark, tables_dir)))


def congestion_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current 5-minute windows at 1.5 times or more of their day part's baseline."""
    return health.congestion_windows(revisions.current_revision_realtime(_realtime_log(spark, tables_dir)))


def busiest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's three busiest hours of the day by mean hourly traffic."""
    return health.busiest_hours(revisions.current_revision_hourly(_hourly_log(spark, tables_dir)))


class DashboardRefresh:
    """Everything one dashboard refresh shows, as lazy DataFrames.

    Views are built on first access, so asking only for ``summary`` does not
    run the heat map's slot discovery.
    """

    def __init__(self, realtime_slice: DataFrame, hourly_slice: DataFrame, expected_locations: int = 3):
        self._rt, self._hr, self.expected_locations = realtime_slice, hourly_slice, expected_locations

    @cached_property
    def summary(self) -> DataFrame:
        """One row: the KPI cards over the 2-hour slice and the record counts of both slices.

        The KPIs are NULL, with zero counts, when that slice is empty.  KPI and
        count rows are tagged, unioned and folded in one aggregation, so the
        one row needs no join.
        """
        latest = views.latest_per_location(self._rt, named_only=False)
        kpis = views.network_kpis(latest, self.expected_locations, keep_empty=True)
        counts = views.record_counts(self._rt, self._hr).drop("has_data")
        folded = kpis.unionByName(counts, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in [*views.KPI_COLUMNS, "realtime_records", "hourly_records"]])
        return folded.withColumn("has_data", (F.col("realtime_records") > 0) | (F.col("hourly_records") > 0))

    @cached_property
    def realtime(self) -> DataFrame:
        return views.newest_first(self._rt.select(*REALTIME_COLUMNS))

    @cached_property
    def hourly(self) -> DataFrame:
        return views.newest_first(self._hr.select(*HOURLY_COLUMNS))

    @cached_property
    def details(self) -> DataFrame:
        return views.details(self._rt)

    @cached_property
    def heatmap(self) -> DataFrame:
        return views.heatmap_long(self._rt)

    @cached_property
    def realtime_trend(self) -> DataFrame:
        return views.trend_series(self._rt)

    @cached_property
    def hourly_trend(self) -> DataFrame:
        return views.trend_series(self._hr)


def refresh(realtime_log: DataFrame, hourly_log: DataFrame, as_of=AS_OF,
            expected_locations: int = 3) -> DashboardRefresh:
    """The dashboard's whole data refresh as of ``as_of``."""
    return DashboardRefresh(realtime_slice(realtime_log, as_of), hourly_slice(hourly_log, as_of), expected_locations)


SLICES = ["realtime", "hourly"]
VIEWS = ["summary", "details", "heatmap", "realtime_trend", "hourly_trend"]


def write_refresh(refreshed: DashboardRefresh, out: str) -> None:
    """Write both slices and every view of a refresh to a folder of its own name under ``out``.

    The views are built from the written slices, so each log is reduced once.
    """
    def write(source: DashboardRefresh, name: str) -> str:
        path = f"{out.rstrip('/')}/{name}"
        getattr(source, name).write.mode("overwrite").parquet(path)
        return path

    read = refreshed.realtime.sparkSession.read
    stored = DashboardRefresh(*[read.parquet(write(refreshed, name)) for name in SLICES], refreshed.expected_locations)
    for name in VIEWS:
        write(stored, name)


def dashboard_refresh(spark: SparkSession, tables_dir: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Refresh and write every view of the dashboard; return the one-row summary.

    Without ``out`` the views go to a folder of this run.
    """
    out = out or run_folder(spark, "dashboard")
    write_refresh(refresh(_realtime_log(spark, tables_dir), _hourly_log(spark, tables_dir), as_of), out)
    return spark.read.parquet(f"{out.rstrip('/')}/summary")


def traffic_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time in which a location's traffic is far from its usual level."""
    return incidents.traffic_incidents(revisions.current_revision_realtime(_realtime_log(spark, tables_dir)))
