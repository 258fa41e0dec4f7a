SELECT table_name, replace(header, ' ', chr(9)) AS header
FROM (VALUES
    ('condition_occurrence', 'person_id condition_concept_id condition_start_date'),
    ('procedure_occurrence', 'person_id procedure_concept_id procedure_date'),
    ('condition_descendants', 'ancestor_concept_id descendant_concept_id descendant_name'),
    ('procedure_descendants', 'ancestor_concept_id descendant_concept_id descendant_name'),
    ('icd2omop', 'icd_concept_id icd_code icd_name icd_vocabulary '
        || 'omop_concept_id source_vocabulary source_code source_name'),
    ('demographics', 'person_id has_srwgs has_ehr_data dob age_at_consent sex_at_birth ancestry_pred')
) AS headers (table_name, header)
