"""Data sources and sinks: raw files, tables, input datasets and scratch storage."""
