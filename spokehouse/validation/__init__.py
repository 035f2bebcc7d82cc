"""Parse, deduplicate and validate raw text records into one typed row per key.

Deduplication ignores data quality status, so a newer invalid record supersedes an older valid one.
Invalid rows are kept, along with their failure reason.
"""
