"""Jobs that write tables, and the approximate reports, on the stored tables."""

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.revisions import current_revision_realtime
from roadpulse.plans import archive_jobs, message_jobs, message_sql
from roadpulse.sources import summary_log
from roadpulse.sources.tables import read_realtime_log
from tests.support import assert_same_rows, data_dir, duck, duck_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = data_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", ["readings_realtime_summary", "readings_hourly_summary", "backfill_realtime",
                                  "backfill_hourly", "codec_round_trip"])
def test_matches_reference_sql(spark, tables, name):
    path, con = tables
    df = getattr(archive_jobs, name)(spark, path)
    sql = getattr(message_sql, f"{name.upper()}_SQL")
    assert_same_rows(spark_rows(df), duck_rows(con, sql, df.columns))


def test_compaction_in_any_split_and_order(spark, tables, tmp_path):
    path, _ = tables
    log = read_realtime_log(spark, path)
    expected = spark_rows(current_revision_realtime(log))
    table, staging = str(tmp_path / "compacted"), str(tmp_path / "staging")
    late, early = log.filter(F.col("start_time") >= "2026-03-09"), log.filter(F.col("start_time") < "2026-03-09")
    for part in (late, early, log.filter(F.col("batch_id") > 100), log):
        summary_log.merge_current_revisions(spark, part, table, staging)
    got = summary_log.read_summary(spark, table, log.columns)
    assert_same_rows(spark_rows(got), expected)
    assert "day=" in " ".join(p.name for p in (tmp_path / "compacted").iterdir())


def test_published_payloads_decode_back(spark, tables):
    path, con = tables
    payloads = archive_jobs.publish_readings(spark, path)
    from roadpulse.operators.decode import decode_readings
    back = decode_readings(payloads, keep=())
    assert_same_rows(spark_rows(back), duck_rows(con, message_sql.CODEC_ROUND_TRIP_SQL, back.columns))


def test_arrival_lag_quantiles_are_close_in_rank(spark, tables):
    path, con = tables
    got = {r["location"]: r for r in message_jobs.arrival_lag_quantiles(spark, path).collect()}
    lags = con.execute(message_sql.DECODED + """
        SELECT location, list(epoch_us(broker_ts) - epoch_us("timestamp")
                                 ORDER BY epoch_us(broker_ts) - epoch_us("timestamp")) FROM usable GROUP BY 1
    """).fetchall()
    assert len(lags) == len(got)
    for location, values in lags:
        row = got[location]
        n = len(values)
        assert row["readings"] == n
        for q, col in ((0.5, "lag_p50"), (0.95, "lag_p95"), (0.99, "lag_p99")):
            v = round(row[col] * 1e6)
            exact_rank = q * n
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks, (location, col)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n) + 1


def test_approx_active_locations_within_five_percent(spark, tables):
    path, con = tables
    got = {r["day"]: r for r in message_jobs.approx_active_locations(spark, path).collect()}
    exact = con.execute(message_sql.DECODED + """
        SELECT CAST("timestamp" AS DATE), count(DISTINCT location), count(*) FROM usable
        WHERE location IS NOT NULL GROUP BY 1
    """).fetchall()
    assert len(exact) == len(got)
    for day, distinct, readings in exact:
        assert got[day]["readings"] == readings
        assert abs(got[day]["distinct_locations"] - distinct) <= 0.05 * distinct


def test_partitioned_log_prunes_old_dates(spark, tmp_path):
    path = data_dir("sf0.001")
    log_path = str(tmp_path / "log")
    summary_log.append_summary(read_realtime_log(spark, path), log_path)
    recent = summary_log.read_summary_since(spark, log_path, "2026-03-15 22:00:00")
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    expected = read_realtime_log(spark, path).filter(F.col("start_time") >= "2026-03-15 22:00:00")
    assert_same_rows(spark_rows(recent), spark_rows(expected))
