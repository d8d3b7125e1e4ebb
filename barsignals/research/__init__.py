"""Signal research: forward returns, threshold sensitivity and correlations."""
