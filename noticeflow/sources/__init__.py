"""Readers for the circulation tables: Parquet snapshots and partitioned JDBC scans."""

from noticeflow.sources.tables import SchemaMismatch, Tables, read_tables

__all__ = ["SchemaMismatch", "Tables", "read_tables"]
