"""Readers and writers for extracts, CSV, JDBC, the warehouse and incremental batch tables."""
