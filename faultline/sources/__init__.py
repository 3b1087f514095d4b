"""Sources and sinks: Parquet tables, topic messages, JSON Lines, reports."""
