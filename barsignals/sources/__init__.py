"""Schema definitions, landing zone readers and output tables."""
