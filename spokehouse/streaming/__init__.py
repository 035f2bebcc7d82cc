"""Streaming jobs that update tables incrementally as raw rows arrive.

Rentals can arrive months late and be corrected even later, so no watermark is used to drop late rows. The latest
version of a record is determined by its lineage columns, never by processing time. The live tables are therefore
identical regardless of read order, batch size or number of restarts. The one exception is the curated fact table
maintained by ``refresh``: by design, each of its micro-batches behaves like one scheduled run.
"""
