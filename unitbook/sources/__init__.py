"""Registry data sources: Parquet folders, JDBC, file streams and SQL."""
