"""Streaming feeds that update tables incrementally as files arrive."""
