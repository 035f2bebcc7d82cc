"""Rider engagement metrics: dormancy, retention and active-rider counts."""
