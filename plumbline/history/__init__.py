"""Reporting queries and maintenance for the result store."""
