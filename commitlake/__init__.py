"""A PySpark medallion (bronze/silver/gold) data lake and analytics for code-hosting events."""

__version__ = "0.1.0"
