"""The arrival-order running maximum against a brute-force scan."""

import datetime as dt
import random

from roadpulse.operators.health import prior_max_in_arrival_order

BASE = dt.datetime(2024, 1, 1, 10, 0)


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # a burst: most rows share one broker time, so order rests on msg_id
        broker = BASE if rng.random() < 0.6 else BASE + dt.timedelta(seconds=rng.randint(-300, 300))
        event = broker - dt.timedelta(seconds=rng.randint(-60, 7200))
        rows.append((i * 7 % n + 1, broker, event, rng.choice(["A", "B", None])))
    return rows


def _brute(rows):
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    out, best = {}, None
    for msg_id, _, event, _ in ordered:
        out[msg_id] = best
        best = event if best is None else max(best, event)
    return out


def test_matches_brute_force_with_a_burst(spark):
    rows = _rows(7, 400)
    df = spark.createDataFrame(rows, "msg_id long, broker_ts timestamp, timestamp timestamp, location string")
    got = {r["msg_id"]: r["prior_max"] for r in
           prior_max_in_arrival_order(df, "timestamp", ["broker_ts", "msg_id"], partitions=6).collect()}
    assert got == _brute(rows)


def test_single_row_and_single_partition(spark):
    rows = [(1, BASE, BASE, "A")]
    df = spark.createDataFrame(rows, "msg_id long, broker_ts timestamp, timestamp timestamp, location string")
    (row,) = prior_max_in_arrival_order(df, "timestamp", ["broker_ts", "msg_id"], partitions=1).collect()
    assert row["prior_max"] is None


def test_null_values_are_skipped(spark):
    rows = [(1, BASE, BASE, "A"), (2, BASE + dt.timedelta(seconds=1), None, "A"),
            (3, BASE + dt.timedelta(seconds=2), BASE - dt.timedelta(hours=1), "A")]
    df = spark.createDataFrame(rows, "msg_id long, broker_ts timestamp, timestamp timestamp, location string")
    got = {r["msg_id"]: r["prior_max"] for r in
           prior_max_in_arrival_order(df, "timestamp", ["broker_ts", "msg_id"], partitions=1).collect()}
    assert got == {1: None, 2: BASE, 3: BASE}


def test_audit_keeps_arrival_order_with_few_shuffle_partitions(spark):
    from roadpulse.plans import message_jobs
    from tests.support import data_dir, spark_rows
    path = data_dir("sf0.01")
    default = spark_rows(message_jobs.late_data_audit(spark, path))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        few = spark_rows(message_jobs.late_data_audit(spark, path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(few, key=repr) == sorted(default, key=repr)
