"""Model training and inference jobs for stored bars and ticks."""
