"""The market data store and the jobs that modify it."""
