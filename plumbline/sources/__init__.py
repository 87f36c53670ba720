"""Data sources and sinks: warehouse tables, control tables, result stores and scratch storage."""
