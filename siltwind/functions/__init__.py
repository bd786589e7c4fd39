"""Column expressions for numbers, times and JSON, all independent of the session time zone."""
