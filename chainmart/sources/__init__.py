"""Data sources and sinks: the raw extracts and the tables that jobs write."""
