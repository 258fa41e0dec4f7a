"""Transformations from raw records and definitions to case/control labels."""
