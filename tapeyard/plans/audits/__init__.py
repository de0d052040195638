"""Read-only audit reports on the feeds and stored data."""
