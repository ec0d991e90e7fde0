"""Structured Streaming jobs that incrementally update tables and accept arbitrarily late data.

A watermark would drop late rows, and a state store without one would grow unbounded. These jobs
keep their state in tables instead, and each micro-batch writes only the keys it affects.
"""
