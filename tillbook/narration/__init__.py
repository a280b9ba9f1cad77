"""Generates narratives from findings and validates them against the findings they should quote."""
