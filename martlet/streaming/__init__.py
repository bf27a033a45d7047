"""Structured Streaming jobs that keep marts current as source files arrive."""
