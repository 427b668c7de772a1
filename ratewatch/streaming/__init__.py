"""Structured Streaming jobs: the breaker and its micro-batch sinks."""
