"""Streaming data quality checks. Late rows are never dropped, and restarts don't affect results."""
