"""Data sources and sinks: CSV landing, versioned tables, run metrics and scratch storage."""
