"""Reference SQL (DuckDB dialect) stating what the dashboard jobs return.

The dashboard clock is fixed at 2026-03-16 00:00 UTC, the end of the stored
logs' span.  The tests run each query beside the Spark job and compare rows.
"""

# Current revisions of both logs, and the two lookback slices.
CURRENT = """
WITH rt_cur AS (
  SELECT * FROM realtime_summary_log
  QUALIFY row_number() OVER (PARTITION BY start_time, location
    ORDER BY batch_id DESC NULLS LAST, data_points DESC NULLS LAST, avg_traffic_count DESC NULLS LAST,
             max_traffic_count DESC NULLS LAST, min_traffic_count DESC NULLS LAST) = 1
), hr_cur AS (
  SELECT * FROM hourly_summary_log
  QUALIFY row_number() OVER (PARTITION BY start_time, location
    ORDER BY batch_id DESC NULLS LAST, avg_traffic_count DESC NULLS LAST) = 1
), rt AS (
  SELECT * FROM rt_cur WHERE start_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 2 HOUR
), hr AS (
  SELECT * FROM hr_cur WHERE start_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 24 HOUR
), rt_raw AS (
  SELECT * FROM realtime_summary_log WHERE start_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 2 HOUR
), hr_raw AS (
  SELECT * FROM hourly_summary_log WHERE start_time >= TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 24 HOUR
), latest AS (
  SELECT location,
    max(start_time) AS start_time,
    arg_max(end_time, start_time) FILTER (WHERE end_time IS NOT NULL) AS end_time,
    arg_max(avg_traffic_count, start_time) FILTER (WHERE avg_traffic_count IS NOT NULL) AS avg_traffic_count,
    arg_max(max_traffic_count, start_time) FILTER (WHERE max_traffic_count IS NOT NULL) AS max_traffic_count,
    arg_max(min_traffic_count, start_time) FILTER (WHERE min_traffic_count IS NOT NULL) AS min_traffic_count,
    arg_max(data_points, start_time) FILTER (WHERE data_points IS NOT NULL) AS data_points
  FROM rt WHERE location IS NOT NULL GROUP BY location
), latest_raw AS (
  SELECT location,
    max(start_time) AS start_time,
    max({'s': start_time, 'd': data_points, 'b': coalesce(batch_id, -9223372036854775807), 'v': end_time})
      FILTER (WHERE end_time IS NOT NULL).v AS end_time,
    max({'s': start_time, 'd': data_points, 'b': coalesce(batch_id, -9223372036854775807), 'v': avg_traffic_count})
      FILTER (WHERE avg_traffic_count IS NOT NULL).v AS avg_traffic_count,
    max({'s': start_time, 'd': data_points, 'b': coalesce(batch_id, -9223372036854775807), 'v': max_traffic_count})
      FILTER (WHERE max_traffic_count IS NOT NULL).v AS max_traffic_count,
    max({'s': start_time, 'd': data_points, 'b': coalesce(batch_id, -9223372036854775807), 'v': min_traffic_count})
      FILTER (WHERE min_traffic_count IS NOT NULL).v AS min_traffic_count,
    max({'s': start_time, 'd': data_points, 'b': coalesce(batch_id, -9223372036854775807), 'v': data_points})
      FILTER (WHERE data_points IS NOT NULL).v AS data_points
  FROM rt_raw WHERE location IS NOT NULL GROUP BY location
)
"""

_KPIS = """
SELECT avg(avg_traffic_count) AS avg_traffic, stddev_samp(avg_traffic_count) AS stddev_traffic,
       count(*)::BIGINT AS active_locations,
       CASE WHEN count(*) = 3 THEN 'All Online' ELSE 'Some Offline' END AS online_status,
       sum(data_points)::BIGINT AS total_data_points, max(start_time) AS last_update
FROM {src} HAVING count(*) > 0
"""

CURRENT_REVISION_REALTIME_SQL = CURRENT + "SELECT * FROM rt_cur"
CURRENT_REVISION_HOURLY_SQL = CURRENT + "SELECT * FROM hr_cur"

RECENT_REALTIME_SQL = CURRENT + """
SELECT start_time, end_time, location, avg_traffic_count, max_traffic_count, min_traffic_count, data_points
FROM rt ORDER BY start_time DESC, location ASC NULLS LAST
"""

RECENT_REALTIME_RAW_SQL = CURRENT + """
SELECT start_time, end_time, location, avg_traffic_count, max_traffic_count, min_traffic_count,
       data_points, batch_id
FROM rt_raw ORDER BY start_time DESC, location ASC NULLS LAST
"""

RECENT_HOURLY_SQL = CURRENT + """
SELECT start_time, end_time, location, avg_traffic_count FROM hr
ORDER BY start_time DESC, location ASC NULLS LAST
"""

RECENT_HOURLY_RAW_SQL = CURRENT + """
SELECT start_time, end_time, location, avg_traffic_count, batch_id FROM hr_raw
ORDER BY start_time DESC, location ASC NULLS LAST
"""

DETAILS_SQL = CURRENT + """
SELECT start_time, location, avg_traffic_count, max_traffic_count, data_points FROM rt
ORDER BY start_time DESC, location ASC NULLS LAST
"""

LATEST_PER_LOCATION_SQL = CURRENT + """
SELECT start_time, end_time, location, avg_traffic_count, max_traffic_count, min_traffic_count, data_points
FROM latest
"""

LATEST_PER_LOCATION_RAW_SQL = CURRENT + """
SELECT start_time, end_time, location, avg_traffic_count, max_traffic_count, min_traffic_count, data_points
FROM latest_raw
"""

NETWORK_KPIS_SQL = CURRENT + _KPIS.format(src="latest")
NETWORK_KPIS_RAW_SQL = CURRENT + _KPIS.format(src="latest_raw")

KPI_CARDS_SQL = CURRENT + """
, k AS (""" + _KPIS.format(src="latest") + """)
SELECT printf('%.1f', avg_traffic) AS avg_label, printf('%.1f', stddev_traffic) AS stddev_label,
       CAST(active_locations AS VARCHAR) AS active_label, online_status AS status,
       CAST(total_data_points AS VARCHAR) AS points_label,
       'Last update: ' || strftime(last_update, '%H:%M:%S') AS last_update_label
FROM k
"""

RECORD_COUNTS_SQL = CURRENT + """
SELECT (SELECT count(*) FROM rt)::BIGINT AS realtime_records, (SELECT count(*) FROM hr)::BIGINT AS hourly_records,
       (SELECT count(*) FROM rt) > 0 OR (SELECT count(*) FROM hr) > 0 AS has_data
"""

RECORD_COUNTS_RAW_SQL = CURRENT + """
SELECT (SELECT count(*) FROM rt_raw)::BIGINT AS realtime_records,
       (SELECT count(*) FROM hr_raw)::BIGINT AS hourly_records,
       (SELECT count(*) FROM rt_raw) > 0 OR (SELECT count(*) FROM hr_raw) > 0 AS has_data
"""

DASHBOARD_REFRESH_SQL = CURRENT + """
, k AS (
  SELECT avg(avg_traffic_count) AS avg_traffic, stddev_samp(avg_traffic_count) AS stddev_traffic,
         count(*)::BIGINT AS active_locations,
         CASE WHEN count(*) = 0 THEN NULL WHEN count(*) = 3 THEN 'All Online' ELSE 'Some Offline' END AS online_status,
         coalesce(sum(data_points), 0)::BIGINT AS total_data_points, max(start_time) AS last_update
  FROM latest
)
SELECT k.*, (SELECT count(*) FROM rt)::BIGINT AS realtime_records,
       (SELECT count(*) FROM hr)::BIGINT AS hourly_records,
       (SELECT count(*) FROM rt) > 0 OR (SELECT count(*) FROM hr) > 0 AS has_data
FROM k
"""

_HEATMAP = """
, cells AS (
  SELECT location, strftime(start_time, '%H:%M') AS slot, avg_traffic_count
  FROM {src} WHERE location IS NOT NULL AND avg_traffic_count IS NOT NULL
), grid AS (
  SELECT l.location, s.slot FROM (SELECT DISTINCT location FROM cells) l CROSS JOIN (SELECT DISTINCT slot FROM cells) s
)
SELECT g.location, g.slot, coalesce(avg(c.avg_traffic_count), 0) AS avg_traffic_count
FROM grid g LEFT JOIN cells c ON c.location = g.location AND c.slot = g.slot
GROUP BY g.location, g.slot
"""

HEATMAP_LONG_SQL = CURRENT + _HEATMAP.format(src="rt")
HEATMAP_LONG_RAW_SQL = CURRENT + _HEATMAP.format(src="rt_raw")

REALTIME_TREND_SQL = CURRENT + """
SELECT location, list({'start_time': start_time, 'avg_traffic_count': avg_traffic_count} ORDER BY start_time) AS series
FROM rt GROUP BY location
"""

HOURLY_TREND_SQL = CURRENT + """
SELECT location, list({'start_time': start_time, 'avg_traffic_count': avg_traffic_count} ORDER BY start_time) AS series
FROM hr GROUP BY location
"""

OFFLINE_LOCATIONS_SQL = CURRENT + """
SELECT location, max(start_time) AS last_seen FROM rt_cur WHERE location IS NOT NULL
GROUP BY location
HAVING max(start_time) < TIMESTAMPTZ '2026-03-16 00:00:00+00' - INTERVAL 2 HOUR
"""

KPI_TIMELINE_SQL = CURRENT + """
, hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 01:00:00+00', TIMESTAMPTZ '2026-03-16 00:00:00+00',
                                INTERVAL 1 HOUR)) AS as_of
), sl AS (
  SELECT h.as_of, c.* FROM hours h JOIN rt_cur c
    ON c.start_time >= h.as_of - INTERVAL 2 HOUR AND c.start_time < h.as_of
  WHERE c.location IS NOT NULL
), lt AS (
  SELECT as_of, location, max(start_time) AS start_time,
    arg_max(avg_traffic_count, start_time) FILTER (WHERE avg_traffic_count IS NOT NULL) AS avg_traffic_count,
    arg_max(data_points, start_time) AS data_points
  FROM sl GROUP BY as_of, location
)
SELECT as_of, avg(avg_traffic_count) AS avg_traffic, stddev_samp(avg_traffic_count) AS stddev_traffic,
       count(*)::BIGINT AS active_locations,
       CASE WHEN count(*) = 3 THEN 'All Online' ELSE 'Some Offline' END AS online_status,
       sum(data_points)::BIGINT AS total_data_points, max(start_time) AS last_update
FROM lt GROUP BY as_of
"""

WINDOW_COVERAGE_SQL = CURRENT + """
SELECT location, CAST(start_time AS DATE) AS day,
       count(DISTINCT start_time) FILTER (WHERE data_points > 0)::BIGINT AS windows_with_data,
       count(*) FILTER (WHERE data_points = 0)::BIGINT AS empty_windows,
       (count(DISTINCT start_time) FILTER (WHERE data_points > 0)) / 288.0 AS coverage
FROM rt_cur WHERE location IS NOT NULL GROUP BY 1, 2
"""

DAY_PART_TAGS_SQL = CURRENT + """
SELECT start_time, location, avg_traffic_count,
  CASE WHEN hour(start_time) BETWEEN 7 AND 9 OR hour(start_time) BETWEEN 17 AND 19 THEN 'rush'
       WHEN hour(start_time) BETWEEN 22 AND 23 OR hour(start_time) BETWEEN 0 AND 5 THEN 'night'
       ELSE 'normal' END AS day_part,
  CASE WHEN hour(start_time) BETWEEN 7 AND 9 OR hour(start_time) BETWEEN 17 AND 19 THEN 80
       WHEN hour(start_time) BETWEEN 22 AND 23 OR hour(start_time) BETWEEN 0 AND 5 THEN 20
       ELSE 50 END AS baseline
FROM rt_cur
"""

DAY_PART_PROFILE_SQL = CURRENT + """
, tagged AS (
  SELECT location, avg_traffic_count,
    CASE WHEN hour(start_time) BETWEEN 7 AND 9 OR hour(start_time) BETWEEN 17 AND 19 THEN 'rush'
         WHEN hour(start_time) BETWEEN 22 AND 23 OR hour(start_time) BETWEEN 0 AND 5 THEN 'night'
         ELSE 'normal' END AS day_part,
    CASE WHEN hour(start_time) BETWEEN 7 AND 9 OR hour(start_time) BETWEEN 17 AND 19 THEN 80
         WHEN hour(start_time) BETWEEN 22 AND 23 OR hour(start_time) BETWEEN 0 AND 5 THEN 20
         ELSE 50 END AS baseline
  FROM hr_cur WHERE location IS NOT NULL AND avg_traffic_count IS NOT NULL
)
SELECT location, day_part, baseline, count(*)::BIGINT AS hours, avg(avg_traffic_count) AS mean_avg,
       avg(avg_traffic_count) - baseline AS deviation
FROM tagged GROUP BY 1, 2, 3
"""

SUMMARY_RECONCILIATION_SQL = CURRENT + """
SELECT h.start_time, h.location, h.avg_traffic_count AS hourly_avg,
       sum(r.avg_traffic_count * r.data_points) / sum(r.data_points) AS realtime_weighted_avg,
       coalesce(sum(r.data_points), 0)::BIGINT AS realtime_points,
       h.avg_traffic_count - sum(r.avg_traffic_count * r.data_points) / sum(r.data_points) AS diff
FROM hr_cur h LEFT JOIN rt_cur r
  ON r.location = h.location AND r.start_time >= h.start_time AND r.start_time < h.end_time
 AND r.data_points > 0
WHERE h.location IS NOT NULL AND h.avg_traffic_count IS NOT NULL
GROUP BY h.start_time, h.end_time, h.location, h.avg_traffic_count
"""

COMPACT_REALTIME_LOG_SQL = CURRENT_REVISION_REALTIME_SQL

_BANDS = """
  CASE WHEN hour(start_time) BETWEEN 7 AND 9 OR hour(start_time) BETWEEN 17 AND 19 THEN 'rush'
       WHEN hour(start_time) BETWEEN 22 AND 23 OR hour(start_time) BETWEEN 0 AND 5 THEN 'night'
       ELSE 'normal' END AS day_part,
  CASE WHEN hour(start_time) BETWEEN 7 AND 9 OR hour(start_time) BETWEEN 17 AND 19 THEN 80
       WHEN hour(start_time) BETWEEN 22 AND 23 OR hour(start_time) BETWEEN 0 AND 5 THEN 20
       ELSE 50 END AS baseline
"""

CONGESTION_WINDOWS_SQL = CURRENT + """
, tagged AS (
  SELECT start_time, location, avg_traffic_count, data_points, """ + _BANDS + """
  FROM rt_cur WHERE location IS NOT NULL AND avg_traffic_count IS NOT NULL
)
SELECT *, avg_traffic_count / baseline AS load_ratio FROM tagged WHERE avg_traffic_count / baseline >= 1.5
"""

BUSIEST_HOURS_SQL = CURRENT + """
, per AS (
  SELECT location, hour(start_time) AS hour_of_day, avg(avg_traffic_count) AS mean_avg, count(*)::BIGINT AS hours
  FROM hr_cur WHERE location IS NOT NULL AND avg_traffic_count IS NOT NULL GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY location ORDER BY mean_avg DESC, hour_of_day) AS rank
FROM per QUALIFY rank <= 3
"""

SENSOR_GAPS_SQL = CURRENT + """
, seen AS (
  SELECT location, start_time, lag(end_time) OVER (PARTITION BY location ORDER BY start_time) AS silent_from
  FROM rt_cur WHERE location IS NOT NULL AND data_points > 0
)
SELECT location, silent_from, start_time AS silent_until,
       CAST(floor((epoch(start_time) - epoch(silent_from)) / 300) AS BIGINT) AS missing_windows
FROM seen WHERE silent_from < start_time
"""

TRAFFIC_INCIDENTS_SQL = CURRENT + """
, deviations AS (
  SELECT location, start_time, avg_traffic_count - median(avg_traffic_count) OVER (PARTITION BY location, hour(start_time)) AS deviation
  FROM rt_cur WHERE location IS NOT NULL AND avg_traffic_count IS NOT NULL
), apart AS (
  SELECT *, CASE WHEN deviation > 0 THEN 'high' ELSE 'low' END AS direction FROM deviations WHERE abs(deviation) > 20
), marked AS (
  SELECT *, CASE WHEN start_time <= lag(start_time) OVER (PARTITION BY location, direction ORDER BY start_time)
                                    + INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS first FROM apart
), numbered AS (
  SELECT *, sum(first) OVER (PARTITION BY location, direction ORDER BY start_time) AS incident FROM marked
)
SELECT location, direction, min(start_time) AS start_time, max(start_time) + INTERVAL 5 MINUTE AS end_time,
       count(*)::BIGINT AS windows, arg_max(deviation, abs(deviation)) AS peak_deviation
FROM numbered GROUP BY location, direction, incident
"""
