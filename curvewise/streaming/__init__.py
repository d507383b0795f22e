"""Structured Streaming jobs that keep the desk's tables current as lines arrive."""
