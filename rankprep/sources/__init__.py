"""Readers for the log tables and the confirmed-stays CSV export."""
