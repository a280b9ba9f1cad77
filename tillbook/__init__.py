"""Retail order analytics on Spark: load, clean, reconcile and analyse orders, and generate narrative reports."""

__version__ = "0.1.0"
