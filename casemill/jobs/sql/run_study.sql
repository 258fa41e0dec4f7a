-- use definitions_by_row as study_definitions
SELECT sheet_name, d.phenotype_id, person_id, status
FROM statuses s JOIN sheet_definitions d ON s.phenotype_id = row_id::VARCHAR
