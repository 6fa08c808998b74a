"""Expand, clean and profile web visit exports with Apache Spark."""

__version__ = "0.2.0"
