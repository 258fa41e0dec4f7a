"""Incremental maintenance of stored tables. All jobs are safe to rerun."""
