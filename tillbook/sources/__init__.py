"""Readers and writers for Parquet inputs, stored tables, CSV deliveries, findings JSON and text files."""
