"""Readers and writers: parquet tables, landed feed pages, the remote feed."""
