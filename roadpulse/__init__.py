"""roadpulse: road-sensor analytics on Apache Spark.

Raw topic messages carry JSON readings (event time, intersection, sensor type,
cars per minute).  The library decodes them, keeps traffic readings, reduces
them to 5-minute and hourly event-time summaries per location (batch or
Structured Streaming, with watermarks for late data), keeps the summaries as
append-only revision logs, and derives the dashboard's views from those logs:
lookback slices, latest-per-location snapshots, network KPIs, trend series and
heat maps, plus sensor-health and audit reports.

Every transform is a function from DataFrame to DataFrame built from Spark's
own operators, so Catalyst prunes columns, pushes filters into the Parquet scan
and aggregates partially before each shuffle.
"""

__all__ = ["schemas", "session"]
