"""The breaker job composed from operators."""
