"""Fixed schemas of readings, topic messages and the two summary logs."""

from pyspark.sql import types as T

# The four fields of one JSON reading, applied on read (never inferred).
READING = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

# One record of the readings topic as landed in a table.
MESSAGE = T.StructType([
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("topic_offset", T.LongType(), False),
    T.StructField("broker_ts", T.TimestampType(), False),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
])

# Archived typed readings (no id; repeats are separate readings).
ARCHIVED_READING = T.StructType([
    T.StructField("reading_ts", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("sensor_type", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

REALTIME_COLUMNS = ["start_time", "end_time", "location", "avg_traffic_count",
                    "max_traffic_count", "min_traffic_count", "data_points"]
HOURLY_COLUMNS = ["start_time", "end_time", "location", "avg_traffic_count"]

REALTIME_LOG = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("avg_traffic_count", T.DoubleType()),
    T.StructField("max_traffic_count", T.IntegerType()),
    T.StructField("min_traffic_count", T.IntegerType()),
    T.StructField("data_points", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

HOURLY_LOG = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("location", T.StringType()),
    T.StructField("avg_traffic_count", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])

# A quarantined message: its topic coordinates, why it failed, and the raw bytes.
QUARANTINE = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])

# Batch id stamped on rows bulk-loaded from stored readings; any streamed
# revision (ids 0, 1, ...) outranks it.
BACKFILL_BATCH_ID = -1
