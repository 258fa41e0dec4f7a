SELECT phenotype_id, role, domain_id, person_id, concept_id, event_date
FROM usable_events JOIN concept_sets USING (domain_id, concept_id)
