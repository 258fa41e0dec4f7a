-- The sheets' definitions with the row as their id, so that one id in two sheets stays apart.
SELECT * REPLACE (row_id::VARCHAR AS phenotype_id) FROM sheet_definitions
