"""Market bar ingestion, indicators, alerts and data quality checks on Apache Spark."""

__version__ = "0.1.0"
