"""Parsing and validation of phenotype definitions from spreadsheets and JSON Lines."""
