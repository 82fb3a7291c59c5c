"""Data quality jobs implemented as resumable Structured Streaming queries."""
