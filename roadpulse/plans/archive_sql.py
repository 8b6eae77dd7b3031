"""Reference SQL (DuckDB dialect) for jobs that combine messages with the stored logs or keep a history."""

from roadpulse.plans.dashboard_sql import CURRENT_REVISION_REALTIME_SQL
from roadpulse.plans.message_sql import DECODED, READINGS_HOURLY_SUMMARY_SQL, REALTIME_SUMMARY_SQL

REPAIR_REALTIME_LOG_SQL = f"""
WITH complete AS ({REALTIME_SUMMARY_SQL}), cur AS ({CURRENT_REVISION_REALTIME_SQL})
SELECT complete.*, (SELECT max(batch_id) + 1 FROM realtime_summary_log) AS batch_id
FROM complete LEFT JOIN cur
  ON complete.start_time = cur.start_time AND complete.location IS NOT DISTINCT FROM cur.location
WHERE cur.start_time IS NULL OR cur.data_points < complete.data_points
"""

REVISION_HISTORY_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start_time, location, batch_id
    ORDER BY data_points DESC NULLS LAST, avg_traffic_count DESC NULLS LAST, max_traffic_count DESC NULLS LAST,
             min_traffic_count DESC NULLS LAST, end_time DESC NULLS LAST) AS place
  FROM realtime_summary_log
)
SELECT start_time, end_time, location, avg_traffic_count, max_traffic_count, min_traffic_count, data_points,
       batch_id AS valid_from,
       lead(batch_id) OVER (PARTITION BY start_time, location ORDER BY batch_id NULLS FIRST) AS valid_until
FROM ranked WHERE place = 1
"""

FAST_CLOCK_LOSSES_SQL = DECODED + """
, seen AS (
  SELECT *, row_number() OVER (ORDER BY broker_ts, msg_id) AS place,
    max("timestamp") OVER before AS m, max(least("timestamp", broker_ts)) OVER before AS c
  FROM usable
  WINDOW before AS (ORDER BY broker_ts, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), ends AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, "timestamp") + INTERVAL 5 MINUTE AS short_end,
            time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS long_end FROM seen
), lost AS (
  SELECT m, short_end <= m - INTERVAL 10 MINUTE AND short_end > c - INTERVAL 10 MINUTE AS short,
            long_end <= m - INTERVAL 1 HOUR AND long_end > c - INTERVAL 1 HOUR AS long
  FROM ends WHERE m IS NOT NULL
), setters AS (
  SELECT "timestamp" AS m, arg_min(struct_pack(location := location, lead := epoch_us("timestamp") - epoch_us(broker_ts)), place)
    AS first FROM seen GROUP BY 1
)
SELECT first.location AS location, count(*) FILTER (WHERE short)::BIGINT AS lost_5min,
       count(*) FILTER (WHERE long)::BIGINT AS lost_hourly, max(first.lead) / 1e6 AS max_lead_seconds
FROM lost JOIN setters USING (m) WHERE short OR long GROUP BY 1
"""

LOCATION_ALIASES_SQL = DECODED + """
, texts AS (
  SELECT location AS alias, lower(trim(location, ' ')) AS place, count(*)::BIGINT AS readings
  FROM usable WHERE location IS NOT NULL GROUP BY 1, 2
), named AS (
  SELECT *, first_value(alias) OVER (PARTITION BY place ORDER BY readings DESC, alias) AS location FROM texts
)
SELECT alias, location, readings FROM named WHERE alias <> location
"""

TOPIC_INGEST_JOB_SQL = DECODED + """
, deliveries AS (
  SELECT topic, msg_id, row_number() OVER (PARTITION BY topic, topic_partition, topic_offset
    ORDER BY broker_ts, payload NULLS FIRST) AS place
  FROM sensor_messages
)
SELECT topic, topic_partition, topic_offset, broker_ts, "timestamp", location, sensor_type, value
FROM decoded JOIN deliveries USING (msg_id) WHERE place = 1 AND is_obj
"""

STREAM_DROPPED_ROWS_SQL = DECODED + """
, days AS (
  SELECT day, row_number() OVER (ORDER BY day) - 1 AS batch
  FROM (SELECT DISTINCT CAST(broker_ts AS DATE) AS day FROM sensor_messages)
), arrived AS (
  SELECT usable.*, batch FROM usable JOIN days ON CAST(broker_ts AS DATE) = day
), seen AS (
  SELECT days.batch, (SELECT max("timestamp") FROM arrived WHERE arrived.batch <= days.batch - 2) AS newest FROM days
), windows AS (
  SELECT '5m' AS grain, INTERVAL 5 MINUTE AS length, INTERVAL 10 MINUTE AS delay
  UNION ALL SELECT '1h', INTERVAL 1 HOUR, INTERVAL 1 HOUR
)
SELECT grain, msg_id, time_bucket(length, "timestamp") AS start_time, time_bucket(length, "timestamp") + length AS end_time,
       location, batch
FROM arrived JOIN seen USING (batch) CROSS JOIN windows
WHERE time_bucket(length, "timestamp") + length <= newest - delay
"""

SILENCE_ALARM_JOB_SQL = DECODED + """
, arrivals AS (
  SELECT location, broker_ts AS last_arrival,
         coalesce(lead(broker_ts) OVER (PARTITION BY location ORDER BY broker_ts),
                  (SELECT max(broker_ts) FROM sensor_messages)) AS until,
         lead(broker_ts) OVER (PARTITION BY location ORDER BY broker_ts) AS back
  FROM usable WHERE location IS NOT NULL
), silences AS (
  SELECT * FROM arrivals WHERE until > last_arrival + INTERVAL 2 HOUR
)
SELECT location, 'silent' AS event, last_arrival + INTERVAL 2 HOUR AS at, last_arrival FROM silences
UNION ALL
SELECT location, 'back' AS event, back AS at, last_arrival FROM silences WHERE back IS NOT NULL
"""

TOPIC_ARCHIVE_JOB_SQL = """
WITH offsets AS (
  SELECT topic, topic_partition, topic_offset, min(CAST(broker_ts AS DATE)) AS day FROM sensor_messages GROUP BY 1, 2, 3
), gaps AS (
  SELECT *, topic_offset - 1 - lag(topic_offset) OVER (PARTITION BY topic, topic_partition ORDER BY topic_offset) AS missing
  FROM offsets
), lost AS (
  SELECT day, topic, topic_partition, sum(missing) AS missing FROM gaps GROUP BY 1, 2, 3
), days AS (
  SELECT CAST(broker_ts AS DATE) AS day, topic, topic_partition, count(*) AS messages,
         coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
         min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
  FROM sensor_messages GROUP BY 1, 2, 3
)
SELECT days.*, coalesce(missing, 0)::BIGINT AS missing_offsets FROM days LEFT JOIN lost USING (day, topic, topic_partition)
"""

TRAFFIC_WITH_TEMPERATURE_SQL = f"""
WITH hours AS ({READINGS_HOURLY_SUMMARY_SQL}), measured AS (
  SELECT location, reading_ts, max(value) AS value FROM sensor_readings
  WHERE sensor_type = 'weather' AND reading_ts IS NOT NULL AND location IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2
), latest AS (
  SELECT start_time, location, max(reading_ts) AS measured_at
  FROM hours JOIN measured USING (location) WHERE reading_ts < end_time GROUP BY 1, 2
)
SELECT hours.*, value AS temperature, measured_at
FROM hours LEFT JOIN latest USING (start_time, location)
LEFT JOIN measured ON measured.location = hours.location AND reading_ts = measured_at
"""

PAYLOAD_FIELDS_SQL = DECODED + """
, fields AS (
  SELECT DISTINCT msg_id, broker_ts, key AS field, CASE
    WHEN type = 'VARCHAR' THEN 'string'
    WHEN type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
      THEN CASE WHEN regexp_full_match(CAST(value AS VARCHAR), '-?[0-9]+') THEN 'integer' ELSE 'decimal' END
    ELSE lower(type) END AS type
  FROM obj, json_each(txt)
  WHERE is_obj
)
SELECT field, type, count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen FROM fields GROUP BY 1, 2
"""
