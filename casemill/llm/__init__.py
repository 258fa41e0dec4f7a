"""Text corpus preparation for language-model training: scans, filters, deduplication and output.

Nothing else in the library depends on this package. Its operators take DataFrames and read only
the columns they document, so extra columns never cause conflicts, regardless of their names.
Columns that an operator adds overwrite any input columns of the same name.
"""
