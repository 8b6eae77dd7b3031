"""Session settings: UTC, the shared checkpoint root and fresh run folders."""

import os

from roadpulse.session import checkpoint_root, ensure_utc, run_folder


def test_utc_is_pinned(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    ensure_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert os.path.isdir(a) and os.listdir(a) == []
    assert spark.sparkContext.getCheckpointDir() is not None
