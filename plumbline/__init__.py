"""Plumbline: data-quality checks and stored rules for Spark tables."""

__version__ = "0.1.0"
