"""Reusable column expressions (no Python UDFs)."""
