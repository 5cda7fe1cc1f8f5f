"""Sources and sinks: Parquet tables, CSV extracts, the feed, stored tables."""
