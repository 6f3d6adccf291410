"""Sources and sinks: Parquet tables, CSV files and the line-level feed."""
