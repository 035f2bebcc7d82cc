"""Data sources and sinks: landing folders, Parquet tables and shared scratch space."""
