"""Models trained on stored bars and ticks."""
