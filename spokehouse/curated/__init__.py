"""Curated star schema: the rentals fact table, its dimensions, and the supporting change feeds and audit log."""
