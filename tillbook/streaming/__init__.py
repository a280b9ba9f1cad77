"""Structured Streaming pipelines for ingestion, cleaning and reporting.

The sources have at-least-once delivery and can be months late, so these queries avoid watermarks, which
would silently drop late rows. Instead, state is a fixed-size record per key, stored on disk in RocksDB.
"""
