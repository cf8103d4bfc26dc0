"""Parquet tables, logs and scratch space on any Hadoop-compatible file system."""
