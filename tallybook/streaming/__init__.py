"""Structured Streaming jobs. Each runs continuously or until all available input is processed."""
