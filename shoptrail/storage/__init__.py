"""Parquet table writes, exactly-once updates and catalog registration."""
