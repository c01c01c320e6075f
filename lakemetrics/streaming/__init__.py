"""Structured Streaming jobs: the customer snapshot, customer stats and the
product mart kept current from streams of Parquet files."""
