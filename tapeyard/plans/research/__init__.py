"""Jobs that derive research data from stored bars and ticks."""
