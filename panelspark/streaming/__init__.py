"""Structured Streaming jobs that keep result tables current as releases arrive."""
