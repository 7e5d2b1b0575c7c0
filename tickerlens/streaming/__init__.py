"""Structured Streaming jobs that keep stage tables current as landed files arrive."""
