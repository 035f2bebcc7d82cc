"""Data quality reports: validation failures, dropped rows, duplicates and late-arriving records."""
