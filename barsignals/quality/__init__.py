"""Non-blocking data quality tests for the feed, the stored bars and the marts. Failures are only reported."""
