"""Job-level guarantees: failures surface, empty slices, and no Python UDF in plans."""

import re

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import dashboard_jobs, message_jobs
from tests.rows import realtime_log
from tests.support import data_dir


def test_read_errors_raise(spark, tmp_path):
    with pytest.raises(Exception):
        dashboard_jobs.dashboard_refresh(spark, str(tmp_path / "missing")).collect()


def test_refresh_of_an_empty_slice(spark):
    log = realtime_log(spark, [("2024-01-01 10:00:00", "A", 5.0, 5, 5, 1, 0)])
    hourly = log.select("start_time", "end_time", "location", "avg_traffic_count", "batch_id")
    row = dashboard_jobs.refresh(log, hourly, as_of="2025-01-01 00:00:00").summary.first().asDict()
    assert row == {"avg_traffic": None, "stddev_traffic": None, "active_locations": 0, "online_status": None,
                   "total_data_points": 0, "last_update": None, "realtime_records": 0, "hourly_records": 0,
                   "has_data": False}
    full = dashboard_jobs.refresh(log, hourly, as_of="2024-01-01 11:00:00")
    assert full.summary.first()["has_data"] is True
    assert full.heatmap.count() == 1 and full.details.count() == 1


JVM_ONLY = ["realtime_summary", "hourly_summary", "sensor_filter", "decode_quality_counts",
            "duplicate_payloads", "arrival_lag_quantiles", "approx_active_locations", "ingest_rate_by_hour"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_message_plans_hold_no_python_udf(spark, name):
    df = getattr(message_jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["network_kpis", "heatmap_long", "kpi_timeline", "summary_reconciliation",
                                  "latest_per_location_raw", "window_coverage"])
def test_dashboard_plans_hold_no_python_udf(spark, name):
    df = getattr(dashboard_jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cutoff_reaches_the_scan(spark):
    df = dashboard_jobs.recent_realtime(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan


def test_decoding_scans_only_the_payload(spark):
    df = message_jobs.realtime_summary(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<payload:binary>" in plan
    assert plan.count("from_json(ArrayType") == 1
    # Any other parse runs only for a number in a text field, whose own text is wanted.
    guarded = re.findall(r"CASE WHEN RLIKE\(_reading#\d+\[0\]\.\w+, [^ ]+ THEN from_json\(StructField", plan)
    assert plan.count("from_json") == 1 + len(guarded)
    assert df.filter(F.col("data_points") < 0).count() == 0


BATCH_JOBS = [(message_jobs, n) for n in [
    "decode_readings", "sensor_filter", "decode_quality_counts", "duplicate_payloads", "realtime_summary",
    "hourly_summary", "daily_summary", "ingest_rate_by_hour", "arrival_lag_quantiles", "approx_active_locations",
    "location_load_share", "sensor_type_mix"]] + [(dashboard_jobs, n) for n in [
    "dashboard_refresh", "recent_realtime", "recent_realtime_raw", "recent_hourly", "recent_hourly_raw", "details",
    "latest_per_location", "latest_per_location_raw", "network_kpis", "network_kpis_raw", "kpi_cards",
    "record_counts", "record_counts_raw", "heatmap_long", "heatmap_long_raw", "heatmap_wide", "realtime_trend",
    "hourly_trend", "offline_locations", "kpi_timeline", "current_revision_realtime", "current_revision_hourly",
    "window_coverage", "day_part_tags", "day_part_profile", "summary_reconciliation", "congestion_windows",
    "busiest_hours", "sensor_gaps"]]


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_plans_hold_no_cartesian_product_or_row_udf(spark, module, name):
    plan = getattr(module, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert banned not in plan, banned
