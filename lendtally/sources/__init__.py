"""Readers and writers for Parquet, CSV, JDBC, versioned tables and scratch storage."""
