-- The definitions that are labelled.
SELECT * FROM phenotype_library
