-- use definitions_by_line as study_definitions
SELECT file_name, domain_id, concept_id, person_id, event_date
FROM raw_events
SEMI JOIN standard_concepts USING (domain_id, concept_id)
JOIN (
    SELECT DISTINCT file_name, domain_id, concept_id
    FROM concept_sets s JOIN file_definitions ON s.phenotype_id = line_id::VARCHAR
    WHERE role = 'case'
) USING (domain_id, concept_id)
