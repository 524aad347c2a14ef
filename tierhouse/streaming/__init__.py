"""Structured Streaming jobs that update the layers and panels as files arrive."""
