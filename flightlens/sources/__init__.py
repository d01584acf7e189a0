"""Readers for the landing tables and CSV files, and the table sinks."""
