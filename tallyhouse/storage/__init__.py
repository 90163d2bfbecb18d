"""Parquet tables with atomic commits, and scratch space on the shared file system."""
