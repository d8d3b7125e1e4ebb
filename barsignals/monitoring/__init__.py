"""Pipeline health monitoring: freshness, ingest lag, provider calls and load."""
