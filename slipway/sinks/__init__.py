"""Output sinks: CSV exports and plain Parquet tables that support overwrite, append and upsert by key."""
