"""Dashboard views over a small literal 5-minute log (as_of 2024-01-02 00:10)."""

import math

from roadpulse.operators import revisions, views
from tests.rows import naive, realtime_log

AS_OF = "2024-01-02 00:10:00"

# start, location, avg, max, min, data_points, batch_id (made up for the test)
LOG = [
    ("2024-01-01 22:05:00", "A", 99.0, 99, 99, 1, 0),    # before the cut-off
    ("2024-01-01 22:10:00", "A", 10.0, 10, 10, 1, 1),    # exactly on the cut-off
    ("2024-01-01 23:55:00", "A", 20.0, 20, 20, 1, 2),    # superseded revision
    ("2024-01-01 23:55:00", "A", 30.0, 40, 20, 2, 3),    # current revision
    ("2024-01-01 23:55:00", "B", 70.0, 80, 60, 2, 3),    # B's last non-null values
    ("2024-01-02 00:00:00", "B", None, None, None, 0, 4),  # all-NULL window
    ("2024-01-02 00:05:00", "A", 50.0, 60, 40, 3, 5),    # A's latest
    ("2024-01-02 00:05:00", None, 5.0, 5, 5, 1, 5),      # NULL location
]


def _slices(spark):
    log = realtime_log(spark, LOG)
    raw = views.recent(log, "2 hours", AS_OF)
    return raw, revisions.current_revision_realtime(raw)


def test_slice_sizes(spark):
    raw, current = _slices(spark)
    assert raw.count() == 7 and current.count() == 6


def test_latest_per_location_mixes_windows(spark):
    _, current = _slices(spark)
    latest = {r["location"]: r for r in views.latest_per_location(current).collect()}
    assert set(latest) == {"A", "B"}
    a, b = latest["A"], latest["B"]
    assert (a["start_time"], a["avg_traffic_count"], a["data_points"]) == (naive("2024-01-02 00:05:00"), 50.0, 3)
    assert (b["start_time"], b["avg_traffic_count"], b["max_traffic_count"], b["data_points"]) == (
        naive("2024-01-02 00:00:00"), 70.0, 80, 0)


def test_kpis(spark):
    _, current = _slices(spark)
    k = views.network_kpis(views.latest_per_location(current)).first()
    assert k["avg_traffic"] == 60.0
    assert math.isclose(k["stddev_traffic"], 14.142136, rel_tol=1e-6)
    assert (k["active_locations"], k["online_status"], k["total_data_points"]) == (2, "Some Offline", 3)
    assert k["last_update"] == naive("2024-01-02 00:05:00")
    cards = views.kpi_cards(views.network_kpis(views.latest_per_location(current))).first()
    assert (cards["avg_label"], cards["stddev_label"], cards["last_update_label"]) == (
        "60.0", "14.1", "Last update: 00:05:00")


def test_kpis_of_one_location_and_of_nothing(spark):
    _, current = _slices(spark)
    one = views.network_kpis(views.latest_per_location(current.filter("location = 'A'"))).first()
    assert one["stddev_traffic"] is None and one["online_status"] == "Some Offline"
    assert views.network_kpis(views.latest_per_location(current.limit(0))).count() == 0


def test_a_slice_without_locations_still_has_kpis(spark):
    log = realtime_log(spark, [("2024-01-02 00:00:00", None, 5.0, 5, 5, 1, 0)])
    want = (None, None, 0, "Some Offline", 0, None)
    latest = views.latest_per_location(log, named_only=False)
    assert tuple(views.network_kpis(latest).first()) == want
    timeline = views.kpi_timeline(log, "2024-01-02 01:00:00", "2024-01-02 01:00:00").collect()
    assert [tuple(r)[1:] for r in timeline] == [want]


def test_heatmap(spark):
    raw, current = _slices(spark)
    assert views.heatmap_slots(current) == ["00:05", "22:10", "23:55"]
    cur = {(r["location"], r["slot"]): r["avg_traffic_count"] for r in views.heatmap_long(current).collect()}
    assert cur == {("A", "00:05"): 50.0, ("A", "22:10"): 10.0, ("A", "23:55"): 30.0,
                   ("B", "00:05"): 0.0, ("B", "22:10"): 0.0, ("B", "23:55"): 70.0}
    rawmap = {(r["location"], r["slot"]): r["avg_traffic_count"] for r in views.heatmap_long(raw).collect()}
    assert rawmap[("A", "23:55")] == 25.0
    wide = {r["location"]: tuple(r)[1:] for r in views.heatmap_wide(current).collect()}
    assert wide == {"A": (50.0, 10.0, 30.0), "B": (0.0, 0.0, 70.0)}


def test_newest_first_puts_null_location_last(spark):
    raw, _ = _slices(spark)
    order = [(r["start_time"], r["location"]) for r in views.newest_first(raw).collect()]
    assert order[0] == (naive("2024-01-02 00:05:00"), "A")
    assert order[1] == (naive("2024-01-02 00:05:00"), None)
    assert [t for t, _ in order] == sorted((t for t, _ in order), reverse=True)


def test_trend_series_keeps_null_averages(spark):
    _, current = _slices(spark)
    series = {r["location"]: [(p["start_time"], p["avg_traffic_count"]) for p in r["series"]]
              for r in views.trend_series(current).collect()}
    assert series["B"] == [(naive("2024-01-01 23:55:00"), 70.0), (naive("2024-01-02 00:00:00"), None)]
    assert series[None] == [(naive("2024-01-02 00:05:00"), 5.0)]


def test_record_counts_and_offline(spark):
    raw, current = _slices(spark)
    counts = views.record_counts(current, current.limit(0)).first()
    assert tuple(counts) == (6, 0, True)
    empty = views.record_counts(current.limit(0), current.limit(0)).first()
    assert tuple(empty) == (0, 0, False)
    log = realtime_log(spark, LOG + [("2024-01-01 20:00:00", "C", 1.0, 1, 1, 1, 0)])
    offline = views.offline_locations(revisions.current_revision_realtime(log), "2 hours", AS_OF).collect()
    assert [(r["location"], r["last_seen"]) for r in offline] == [("C", naive("2024-01-01 20:00:00"))]


def test_current_revision_ranking(spark):
    rows = [("2024-01-01 10:00:00", "A", 1.0, 1, 1, 1, None), ("2024-01-01 10:00:00", "A", 2.0, 2, 2, 1, -1),
            ("2024-01-01 10:00:00", "A", 3.0, 3, 3, 1, 0), ("2024-01-01 10:05:00", "A", 1.0, 1, 1, 5, None),
            ("2024-01-01 10:05:00", "A", 9.0, 9, 9, 2, None), ("2024-01-01 10:10:00", None, 4.0, 4, 4, 1, 7),
            ("2024-01-01 10:10:00", None, 4.0, 4, 4, 1, 7)]
    out = {(r["start_time"], r["location"]): (r["avg_traffic_count"], r["batch_id"])
           for r in revisions.current_revision_realtime(realtime_log(spark, rows)).collect()}
    assert out == {(naive("2024-01-01 10:00:00"), "A"): (3.0, 0), (naive("2024-01-01 10:05:00"), "A"): (1.0, None),
                   (naive("2024-01-01 10:10:00"), None): (4.0, 7)}


def test_wide_heatmap_matches_long_form_on_stored_log(spark):
    from roadpulse.plans import dashboard_jobs
    from tests.support import data_dir
    path = data_dir("sf0.01")
    wide = dashboard_jobs.heatmap_wide(spark, path)
    long = {(r["location"], r["slot"]): r["avg_traffic_count"] for r in dashboard_jobs.heatmap_long(spark, path).collect()}
    slots = [c for c in wide.columns if c != "location"]
    assert slots == sorted(slots)
    cells = {(r["location"], s): r[s] for r in wide.collect() for s in slots}
    assert cells == long
