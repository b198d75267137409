"""Structured Streaming jobs that keep ledger-derived tables current."""
