-- Every row of the six analysis tables as a list of text fields, with its lookup key.
SELECT 'condition_occurrence' AS table_name, condition_concept_id AS key, [*COLUMNS(*)] AS fields
FROM (SELECT COLUMNS(*)::VARCHAR FROM condition_extract)
UNION ALL
SELECT 'procedure_occurrence', procedure_concept_id, [*COLUMNS(*)]
FROM (SELECT COLUMNS(*)::VARCHAR FROM procedure_extract)
UNION ALL
SELECT 'condition_descendants', ancestor_concept_id, [*COLUMNS(*)]
FROM (SELECT COLUMNS(*)::VARCHAR FROM condition_descendants)
UNION ALL
SELECT 'procedure_descendants', ancestor_concept_id, [*COLUMNS(*)]
FROM (SELECT COLUMNS(*)::VARCHAR FROM procedure_descendants)
UNION ALL
SELECT 'icd2omop', icd_code, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM icd_crosswalk)
UNION ALL
SELECT 'demographics', person_id, [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM demographics_with_ancestry)
