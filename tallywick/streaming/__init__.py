"""Structured Streaming jobs: the micro-batch metrics pipeline and engine-held aggregations."""
