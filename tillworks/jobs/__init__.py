"""Scheduled jobs: medallion refresh, validation, merges and backfills."""
