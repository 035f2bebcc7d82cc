"""Ingest landed files into raw tables, without trimming, casting or deduplication."""
