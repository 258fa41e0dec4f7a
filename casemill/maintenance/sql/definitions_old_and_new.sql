-- Both versions of the library side by side, told apart by a prefix on the id.
SELECT * REPLACE ('old:' || phenotype_id AS phenotype_id) FROM phenotype_library
UNION ALL BY NAME
SELECT * REPLACE ('new:' || phenotype_id AS phenotype_id) FROM library_upsert
