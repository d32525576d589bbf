"""Streaming jobs that keep the extracts, the ledger, hourly counts and sessions current."""
