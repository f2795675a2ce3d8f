"""Writers: the Parquet archive, metric logs, versioned totals, JSON files, messages and JDBC."""
