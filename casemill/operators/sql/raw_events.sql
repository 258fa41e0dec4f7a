SELECT
    'Condition' AS domain_id, condition_occurrence_id AS occurrence_id, person_id,
    condition_concept_id AS concept_id, condition_source_concept_id AS source_concept_id,
    condition_start_date AS event_date, site_code, received_at
FROM condition_occurrence
UNION ALL
SELECT
    'Procedure', procedure_occurrence_id, person_id, procedure_concept_id,
    procedure_source_concept_id, procedure_date, site_code, received_at
FROM procedure_occurrence
