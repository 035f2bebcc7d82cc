"""Detect fraud and faulty telemetry. Checks run on all trips, including those that validation drops."""
