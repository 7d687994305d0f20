"""Structured Streaming jobs that consume deliveries from an inbox."""
