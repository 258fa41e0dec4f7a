SELECT
    phenotype_id, person_id, e.domain_id, concept_id, event_date, concept_name, is_seed,
    event_date = first_date AS is_first
FROM dated_events e
JOIN concept_sets USING (domain_id, concept_id)
JOIN case_cohort USING (phenotype_id, person_id)
JOIN concept USING (concept_id)
WHERE role = 'case'
