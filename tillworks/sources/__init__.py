"""Data sources: Parquet exports, the JSON landing zone and historical replays."""
