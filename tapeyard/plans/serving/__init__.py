"""Jobs that serve historical data for single loads and parameter sweeps."""
