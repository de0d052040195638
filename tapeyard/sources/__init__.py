"""Readers and writers: partitioned Parquet, database snapshots, JSON lines and CSV."""
