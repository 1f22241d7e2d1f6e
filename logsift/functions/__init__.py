"""Column expressions: default patterns, regex helpers and time-of-day arithmetic."""
