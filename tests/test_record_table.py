"""Topic records in a keyed table: redeliveries in any order change nothing (records made up for the tests)."""

import datetime as dt
import random

import pytest

from roadpulse.sources.record_table import merge_records, read_records, stored_quarantine, stored_readings
from tests.rows import BROKER, reading

SCHEMA = "topic string, topic_partition int, topic_offset long, broker_ts timestamp, payload binary"


def _first(records):
    """The delivery that stands for each record, by a plain scan."""
    best = {}
    for r in records:
        key, rank = r[:3], (r[3], r[4] is not None, r[4] or b"")
        if key not in best or rank < best[key][0]:
            best[key] = rank, r
    return {key: r for key, (_, r) in best.items()}


@pytest.fixture(scope="module")
def deliveries():
    rng = random.Random(7)
    payloads = [reading("2024-01-01T10:00:00", "A", 1), reading("2024-01-01T10:00:00", "B", 2, "weather"), b"broken", b"", None, b"[1]"]
    return [("t" if rng.random() < 0.7 else "007", rng.randrange(2), rng.randrange(30),
             BROKER + dt.timedelta(seconds=rng.randrange(3)), rng.choice(payloads)) for _ in range(200)]


def _check(spark, path, records):
    wanted = _first(records)
    rows = read_records(spark, path).collect()
    found = {(r["topic"], r["topic_partition"], r["topic_offset"]): (r["broker_ts"], r["payload"]) for r in rows}
    assert len(found) == len(rows)
    naive = lambda ts: ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert found == {key: (naive(r[3]), r[4]) for key, r in wanted.items()}
    objects = sum(r[4] is not None and r[4].startswith(b"{") for r in wanted.values())
    assert stored_readings(spark, path).count() == objects
    assert stored_quarantine(spark, path).count() == len(wanted) - objects
    return sorted(map(tuple, rows), key=repr)


def test_any_order_gives_the_same_table(spark, tmp_path, deliveries):
    tables = []
    for seed in (1, 2):
        path, order = str(tmp_path / f"records{seed}"), list(deliveries)
        random.Random(seed).shuffle(order)
        for start in range(0, 200, 70):
            merge_records(spark.createDataFrame(order[start:start + 70], SCHEMA), path, block_size=10)
        tables.append(_check(spark, path, order))
    assert tables[0] == tables[1]
    # Everything again, as after lost progress.
    merge_records(spark.createDataFrame(deliveries, SCHEMA), path, block_size=10)
    assert _check(spark, path, deliveries) == tables[0]


def test_redelivery_writes_no_file(spark, tmp_path, deliveries):
    path = tmp_path / "records"
    df = spark.createDataFrame(deliveries, SCHEMA)
    merge_records(df, str(path))
    files = {f for f in path.rglob("*.parquet")}
    merge_records(df, str(path))
    assert {f for f in path.rglob("*.parquet")} == files


def test_empty_delivery(spark, tmp_path):
    merge_records(spark.createDataFrame([], SCHEMA), str(tmp_path / "records"))
    assert stored_readings(spark, str(tmp_path / "records")).count() == 0
