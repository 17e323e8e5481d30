"""Readers and writers: parquet tables, the check stream and the alert sinks."""
