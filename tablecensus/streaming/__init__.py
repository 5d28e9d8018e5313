"""Structured Streaming jobs that keep catalog state current as files arrive."""
