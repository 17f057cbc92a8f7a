"""Readers and writers for Parquet, JSON, JDBC, versioned tables and shared scratch storage."""
