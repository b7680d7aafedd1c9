"""Parquet tables in the Spark catalog with atomic, idempotent writes."""
