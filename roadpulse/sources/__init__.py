"""Sources and sinks: Parquet tables, topic messages, summary logs and JDBC."""
