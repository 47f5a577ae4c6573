"""Readers for the source feeds: Parquet files, JSON Lines and the zone CSV."""
