"""Column expressions for timestamp arithmetic, time zone conversion and price validation."""
