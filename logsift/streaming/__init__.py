"""Structured Streaming versions of the reports, incremental totals and upserts."""
