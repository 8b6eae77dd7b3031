"""The traffic forecast, the daily sketches and location spellings, against plain computations."""

import datetime as dt
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.aliases import location_aliases, with_one_spelling
from roadpulse.operators.forecast import traffic_forecast
from roadpulse.operators.sketches import range_figures, read_day_sketches, store_day_sketches
from roadpulse.plans import archive_jobs
from tests.support import data_dir


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, tables):
    path = data_dir(tables)
    predicted = archive_jobs.traffic_forecast(spark, path).toPandas()
    assert (predicted.groupby("location").size() == 24).all() and predicted["predicted"].notna().all()
    readings = archive_jobs.read_readings(spark, path).filter("sensor_type = 'traffic'")
    means = (readings.filter("reading_ts < '2026-03-15' and value is not null and location is not null")
             .groupBy("location").agg(F.avg("value").alias("mean")).toPandas())
    assert set(means["location"]) == set(predicted["location"])
    real = archive_jobs.readings_hourly_summary(spark, path).filter("avg_traffic_count is not null").toPandas()
    both = predicted.merge(real, on=["location", "start_time"]).merge(means, on="location")
    error = lambda c: (both[c] - both["avg_traffic_count"]).abs().mean()
    assert len(both) > 30 and error("predicted") <= 0.7 * error("mean")


def test_forecast_ignores_later_readings(spark):
    # Readings made up for the test: one location without a single reading at most hours.
    hour = lambda h: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)
    past = [(hour(h), place, 10 * (h % 24)) for h in range(24, 72) for place in ("A", "B") if h % 3] + [(hour(30), "rare", 50), (None, "A", 9)]
    later = [(hour(72), "A", 9999), (hour(80), "new", 1), (hour(40), "A", None), (hour(40), None, 5)]
    schema = "timestamp timestamp, location string, value int"
    one, two = [{tuple(r[:2]): r[2] for r in traffic_forecast(spark.createDataFrame(rows, schema), "2024-01-04 00:00:00").collect()}
                for rows in (past, past + later)]
    assert one == pytest.approx(two)
    assert {k[0] for k in one} == {"A", "B", "rare"} and len(one) == 72
    assert one["A", hour(73)] < one["A", hour(80)] < one["A", hour(95)]
    assert one["rare", hour(80)] > one["A", hour(80)] - 60


def test_sketches_answer_ranges(spark, tmp_path):
    # Readings made up for the test: some locations report every day, some on one.
    base = dt.datetime(2024, 1, 1)
    rows = [(base + dt.timedelta(days=d, minutes=i), base + dt.timedelta(days=d, minutes=i, seconds=-((i * 7919) % 1000)),
             None if i % 50 == 0 else f"place {i % 40 if i % 2 else i + 1000 * d}")
            for d in (0, 1, 2, 5, 9) for i in range(1200)]
    df = spark.createDataFrame(rows, "broker_ts timestamp, timestamp timestamp, location string")
    path = tmp_path / "days"
    store_day_sketches(df.filter("broker_ts < '2024-01-06'"), str(path))
    files = {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}
    store_day_sketches(df.filter("broker_ts >= '2024-01-06'"), str(path))
    assert files.items() <= {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}.items()

    by_day = defaultdict(list)
    for broker, event, place in rows:
        by_day[broker.date()].append(((broker - event).total_seconds(), place))
    found = {r["day"]: r for r in range_figures(read_day_sketches(spark, str(path))).collect()}
    assert set(found) == set(by_day)
    for day, r in found.items():
        own = [x for d, xs in by_day.items() if dt.timedelta(0) <= day - d < dt.timedelta(days=7) for x in xs]
        lags, places = sorted(x[0] for x in own), {p for _, p in own if p}
        assert r["readings"] == len(own) and abs(r["distinct_locations"] - len(places)) <= 0.05 * len(places)
        for p, lag in ((0.5, r["lag_p50"]), (0.95, r["lag_p95"]), (0.99, r["lag_p99"])):
            low, high = int((p - 0.01) * len(lags)), min(len(lags) - 1, int((p + 0.01) * len(lags)) + 1)
            assert lags[low] <= lag <= lags[high]


def test_no_two_spellings_remain(spark):
    texts = ["Main St"] * 3 + [" main st ", "MAIN ST", "MAIN ST", "Zürich", "ZÜRICH", "Zürich ", "Zurich", "a  b", "a b", "\tmain st", None, None]
    df = spark.createDataFrame([(t,) for t in texts], "location string")
    aliases = location_aliases(df)
    assert {tuple(r) for r in aliases.collect()} == {(" main st ", "Main St", 1), ("MAIN ST", "Main St", 2), ("Zürich", "ZÜRICH", 1),
                                                     ("Zürich ", "ZÜRICH", 1)}
    mended = Counter(r[0] for r in with_one_spelling(df, aliases).collect())
    assert mended == {"Main St": 6, "ZÜRICH": 3, "Zurich": 1, "a  b": 1, "a b": 1, "\tmain st": 1, None: 2}
