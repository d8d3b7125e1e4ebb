"""Ingestion of raw provider rows into stored bars, and maintenance of the ticker dimension."""
