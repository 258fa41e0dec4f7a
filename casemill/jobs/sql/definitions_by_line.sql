SELECT * REPLACE (line_id::VARCHAR AS phenotype_id) FROM file_definitions
