"""Data sources and sinks: table definitions, the warehouse, file I/O and scratch storage."""
