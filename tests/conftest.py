import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from roadpulse.session import build_session
    root = str(tmp_path_factory.mktemp("checkpoints"))
    spark = build_session("roadpulse-tests", master="local[4]", shuffle_partitions=8,
                          checkpoint_dir=root)
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()
