"""Sources and sinks: Parquet tables, the table catalog, pipe-CSV exports, JDBC and landed objects."""
