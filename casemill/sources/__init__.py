"""Readers and writers for source tables, delimited text, and tables with safe overwrites."""
