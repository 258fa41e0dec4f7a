"""Vocabulary analysis for phenotype definitions: usage, coverage gaps and misleading list items."""
