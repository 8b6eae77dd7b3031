"""Repairing the 5-minute log from stored messages, and reading it as of any micro-batch (rows made up for the tests)."""

import random

from roadpulse.operators.revisions import current_revision_realtime, revision_history, valid_as_of
from roadpulse.plans.archive_jobs import repair_log
from roadpulse.schemas import REALTIME_COLUMNS, REALTIME_LOG
from roadpulse.sources.summary_log import append_summary, read_summary
from tests.rows import messages, reading, realtime_log
from tests.support import assert_same_rows, spark_rows


def _read(spark, path):
    return read_summary(spark, path, REALTIME_LOG.fieldNames())


def test_second_repair_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "log")
    sent = [("10:00:10", "A", 10), ("10:01:00", "A", 20), ("10:02:00", None, 7), ("10:03:00", None, 9), ("10:04:00", "B", 5),
            ("10:05:00", "B", None), ("10:10:00", "C", 1), ("10:15:00", "D", 4)]
    stored = messages(spark, [reading(f"2024-01-01T{t}", place, value) for t, place, value in sent])
    log = [("2024-01-01 10:00:00", "A", 10.0, 10, 10, 1, 3),      # short of one reading
           ("2024-01-01 10:00:00", "A", 99.0, 99, 99, 9, 2),      # outdated, so its data points don't count
           ("2024-01-01 10:00:00", None, 7.0, 7, 7, 1, None),     # NULL location, short
           ("2024-01-01 10:00:00", "B", 5.0, 5, 5, 1, 7),         # complete
           ("2024-01-01 10:10:00", "C", 1.5, 2, 1, 2, -1),        # more than the messages show
           ("2024-01-01 09:00:00", "E", 3.0, 3, 3, 1, 0)]         # only in the log
    append_summary(realtime_log(spark, log), path)
    before = spark_rows(_read(spark, path))

    added = repair_log(spark, stored, path).select("location", "avg_traffic_count", "data_points", "batch_id").collect()
    assert sorted(map(tuple, added), key=repr) == sorted(
        [("A", 15.0, 2, 8), (None, 8.0, 2, 8), ("B", None, 0, 8), ("D", 4.0, 1, 8)], key=repr)
    assert repair_log(spark, stored, path).count() == 0

    repaired = _read(spark, path)
    current = {(r["start_time"].isoformat(), r["location"]): r["data_points"] for r in current_revision_realtime(repaired).collect()}
    assert current == {("2024-01-01T10:00:00", "A"): 2, ("2024-01-01T10:00:00", None): 2, ("2024-01-01T10:00:00", "B"): 1,
                       ("2024-01-01T10:05:00", "B"): 0, ("2024-01-01T10:10:00", "C"): 2, ("2024-01-01T10:15:00", "D"): 1,
                       ("2024-01-01T09:00:00", "E"): 1}
    assert_same_rows(spark_rows(repaired.filter("batch_id is null or batch_id < 8")), before)


def test_log_as_of_any_batch(spark):
    rng = random.Random(1)
    rows = [(f"2024-01-01 10:{5 * rng.randrange(3):02}:00", rng.choice(["A", "B", None]), v := float(rng.randrange(3)), int(v), int(v),
             rng.randrange(3), rng.choice([None, -1, 0, 2, 5])) for _ in range(60)]
    log = realtime_log(spark, rows)
    history = revision_history(log).cache()
    for batch in (-2, -1, 0, 1, 2, 4, 5, 9):
        seen = current_revision_realtime(log.filter(f"batch_id is null or batch_id <= {batch}")).select(*REALTIME_COLUMNS)
        assert_same_rows(spark_rows(valid_as_of(history, batch).select(*REALTIME_COLUMNS)), spark_rows(seen))
    assert_same_rows(spark_rows(history.filter("valid_until is null").select(*REALTIME_COLUMNS)),
                     spark_rows(current_revision_realtime(log).select(*REALTIME_COLUMNS)))
    history.unpersist()
