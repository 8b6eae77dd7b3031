"""Reference SQL (DuckDB dialect) stating what the message jobs return.

Each constant is a complete query over the tables registered as views under
their own names; the tests run it beside the Spark job and compare rows.
They are written independently of the Spark code, in the plainest SQL that
states the rule.
"""

# Messages decoded by the permissive four-field rule.
DECODED = r"""
WITH msg AS (
  SELECT msg_id, topic_partition, topic_offset, broker_ts, payload,
         try(decode(payload)) AS txt
  FROM sensor_messages
), valid AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS j FROM msg
), obj0 AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj FROM valid
), obj AS (
  SELECT msg_id, topic_partition, topic_offset, broker_ts, payload, is_obj,
         CASE WHEN is_obj THEN j END AS txt
  FROM obj0
), decoded AS (
  SELECT msg_id, topic_partition, topic_offset, broker_ts, payload, is_obj,
    CASE WHEN is_obj THEN
      CASE json_type(txt, '$.timestamp')
        WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(txt, '$.timestamp'),
                 '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}(:?\d{2})?)?')
             THEN try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMPTZ) END
        WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract(txt, '$.timestamp') AS BIGINT))
        WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract(txt, '$.timestamp') AS BIGINT))
        WHEN 'DOUBLE' THEN to_timestamp(CAST(json_extract(txt, '$.timestamp') AS DOUBLE))
      END
    END AS "timestamp",
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.location') = 'VARCHAR' THEN json_extract_string(txt, '$.location')
           WHEN json_type(txt, '$.location') = 'NULL' THEN NULL
           ELSE CAST(json_extract(txt, '$.location') AS VARCHAR) END
    END AS location,
    CASE WHEN is_obj THEN
      CASE WHEN json_type(txt, '$.sensor_type') = 'VARCHAR' THEN json_extract_string(txt, '$.sensor_type')
           WHEN json_type(txt, '$.sensor_type') = 'NULL' THEN NULL
           ELSE CAST(json_extract(txt, '$.sensor_type') AS VARCHAR) END
    END AS sensor_type,
    CASE WHEN is_obj AND json_type(txt, '$.value') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(CAST(json_extract(txt, '$.value') AS VARCHAR) AS INTEGER) END AS value
  FROM obj
), traffic AS (
  SELECT * FROM decoded WHERE sensor_type = 'traffic'
), usable AS (
  SELECT * FROM traffic WHERE "timestamp" IS NOT NULL
)
"""

DECODE_READINGS_SQL = DECODED + """
SELECT msg_id, "timestamp", location, sensor_type, value FROM decoded
"""

SENSOR_FILTER_SQL = DECODED + """
SELECT msg_id, "timestamp", location, sensor_type, value FROM traffic
"""

MALFORMED_MESSAGES_SQL = """
WITH t AS (
  SELECT *, try(decode(payload)) AS txt FROM sensor_messages
), v AS (
  SELECT *, CASE WHEN json_valid(txt) THEN txt END AS j FROM t
), c AS (
  SELECT msg_id, topic_partition, topic_offset, broker_ts, payload,
    CASE WHEN payload IS NULL THEN 'null'
         WHEN octet_length(payload) = 0 THEN 'empty'
         WHEN j IS NULL THEN 'invalid_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM v
)
SELECT msg_id, topic_partition, topic_offset, broker_ts, reason, payload FROM c WHERE reason IS NOT NULL
"""

DECODE_QUALITY_COUNTS_SQL = DECODED + """
SELECT count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE NOT is_obj)::BIGINT AS undecodable,
       count(*) FILTER (WHERE is_obj AND "timestamp" IS NULL)::BIGINT AS null_timestamp,
       count(*) FILTER (WHERE is_obj AND location IS NULL)::BIGINT AS null_location,
       count(*) FILTER (WHERE is_obj AND value IS NULL)::BIGINT AS null_value,
       count(*) FILTER (WHERE is_obj AND (sensor_type IS NULL OR sensor_type <> 'traffic'))::BIGINT AS not_traffic,
       count(*) FILTER (WHERE is_obj AND sensor_type = 'traffic' AND "timestamp" IS NOT NULL)::BIGINT AS usable
FROM decoded
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT payload, count(*)::BIGINT AS copies, min(msg_id) AS first_msg_id,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM sensor_messages
WHERE payload IS NOT NULL AND octet_length(payload) > 0
GROUP BY payload HAVING count(*) >= 2
"""

REALTIME_SUMMARY_SQL = DECODED + """
SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS start_time,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS end_time,
       location, avg(value) AS avg_traffic_count, max(value) AS max_traffic_count,
       min(value) AS min_traffic_count, count(value)::BIGINT AS data_points
FROM usable GROUP BY 1, 2, 3
"""

HOURLY_SUMMARY_SQL = DECODED + """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS start_time,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS end_time,
       location, avg(value) AS avg_traffic_count
FROM usable GROUP BY 1, 2, 3
"""

DAILY_SUMMARY_SQL = DECODED + """
SELECT time_bucket(INTERVAL 1 DAY, "timestamp") AS start_time,
       time_bucket(INTERVAL 1 DAY, "timestamp") + INTERVAL 1 DAY AS end_time,
       location, avg(value) AS avg_traffic_count, max(value) AS max_traffic_count,
       min(value) AS min_traffic_count, count(value)::BIGINT AS data_points
FROM usable GROUP BY 1, 2, 3
"""

INGEST_RATE_BY_HOUR_SQL = """
SELECT topic_partition, date_trunc('hour', broker_ts) AS hour_start, count(*)::BIGINT AS messages,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM sensor_messages GROUP BY 1, 2
"""

LATE_DATA_AUDIT_SQL = DECODED + """
, ordered AS (
  SELECT location, "timestamp",
         max("timestamp") OVER (ORDER BY broker_ts, msg_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM usable
)
SELECT location, count(*)::BIGINT AS readings,
  count(*) FILTER (WHERE m IS NOT NULL AND time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE
                   <= m - INTERVAL 10 MINUTE)::BIGINT AS late_5min,
  count(*) FILTER (WHERE m IS NOT NULL AND time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR
                   <= m - INTERVAL 1 HOUR)::BIGINT AS late_hourly
FROM ordered GROUP BY location
"""

# The 5-minute and hourly summaries of the archived readings table.
READINGS_REALTIME_SUMMARY_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, reading_ts) AS start_time,
       time_bucket(INTERVAL 5 MINUTE, reading_ts) + INTERVAL 5 MINUTE AS end_time,
       location, avg(value) AS avg_traffic_count, max(value) AS max_traffic_count,
       min(value) AS min_traffic_count, count(value)::BIGINT AS data_points
FROM sensor_readings WHERE sensor_type = 'traffic' AND reading_ts IS NOT NULL
GROUP BY 1, 2, 3
"""

READINGS_HOURLY_SUMMARY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, reading_ts) AS start_time,
       time_bucket(INTERVAL 1 HOUR, reading_ts) + INTERVAL 1 HOUR AS end_time,
       location, avg(value) AS avg_traffic_count
FROM sensor_readings WHERE sensor_type = 'traffic' AND reading_ts IS NOT NULL
GROUP BY 1, 2, 3
"""

BACKFILL_REALTIME_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, reading_ts) AS start_time,
       time_bucket(INTERVAL 5 MINUTE, reading_ts) + INTERVAL 5 MINUTE AS end_time,
       location, avg(value) AS avg_traffic_count, max(value) AS max_traffic_count,
       min(value) AS min_traffic_count, count(value)::BIGINT AS data_points, -1::BIGINT AS batch_id
FROM sensor_readings
WHERE sensor_type = 'traffic' AND reading_ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
  AND reading_ts < TIMESTAMPTZ '2026-03-03 00:00:00+00'
GROUP BY 1, 2, 3
"""

BACKFILL_HOURLY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, reading_ts) AS start_time,
       time_bucket(INTERVAL 1 HOUR, reading_ts) + INTERVAL 1 HOUR AS end_time,
       location, avg(value) AS avg_traffic_count, -1::BIGINT AS batch_id
FROM sensor_readings
WHERE sensor_type = 'traffic' AND reading_ts >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
  AND reading_ts < TIMESTAMPTZ '2026-03-03 00:00:00+00'
GROUP BY 1, 2, 3
"""

CODEC_ROUND_TRIP_SQL = """
SELECT reading_ts AS "timestamp", location, sensor_type, value FROM sensor_readings
"""

INGEST_READINGS_JOB_SQL = DECODED + """
SELECT msg_id, broker_ts, "timestamp", location, sensor_type, value FROM decoded WHERE is_obj
"""

STREAM_REALTIME_SUMMARY_SQL = REALTIME_SUMMARY_SQL
STREAM_HOURLY_SUMMARY_SQL = HOURLY_SUMMARY_SQL

STREAM_SUMMARY_JOB_SQL = DECODED + """
SELECT '5m' AS grain, time_bucket(INTERVAL 5 MINUTE, "timestamp") AS start_time,
       time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS end_time,
       location, avg(value) AS avg_traffic_count, max(value) AS max_traffic_count,
       min(value) AS min_traffic_count, count(value)::BIGINT AS data_points
FROM usable GROUP BY 2, 3, 4
UNION ALL
SELECT '1h' AS grain, time_bucket(INTERVAL 1 HOUR, "timestamp") AS start_time,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS end_time,
       location, avg(value) AS avg_traffic_count, NULL::INTEGER AS max_traffic_count,
       NULL::INTEGER AS min_traffic_count, NULL::BIGINT AS data_points
FROM usable GROUP BY 2, 3, 4
"""

LATE_READINGS_SQL = DECODED + """
, ordered AS (
  SELECT msg_id, broker_ts, "timestamp", location,
         max("timestamp") OVER (ORDER BY broker_ts, msg_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM usable
), flagged AS (
  SELECT *,
    coalesce(time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE <= prior_max - INTERVAL 10 MINUTE, false)
      AS late_5min,
    coalesce(time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR <= prior_max - INTERVAL 1 HOUR, false)
      AS late_hourly
  FROM ordered
)
SELECT * FROM flagged WHERE late_5min OR late_hourly
"""

LOCATION_LOAD_SHARE_SQL = DECODED + """
, per AS (
  SELECT CAST("timestamp" AS DATE) AS day, location, count(*)::BIGINT AS readings FROM usable GROUP BY 1, 2
)
SELECT day, location, readings, sum(readings) OVER (PARTITION BY day)::BIGINT AS day_readings,
       readings / sum(readings) OVER (PARTITION BY day) AS share
FROM per
"""

SENSOR_TYPE_MIX_SQL = DECODED + """
SELECT CAST(broker_ts AS DATE) AS day, sensor_type, count(*)::BIGINT AS messages,
       count("timestamp")::BIGINT AS with_timestamp, count(value)::BIGINT AS with_value
FROM decoded GROUP BY 1, 2
"""
