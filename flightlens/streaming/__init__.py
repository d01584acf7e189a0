"""Structured Streaming versions of the ingest, clean-up and live reports."""
