"""Batch jobs that write the store, definitions, matrix and counts, plus the end-to-end pipeline."""
