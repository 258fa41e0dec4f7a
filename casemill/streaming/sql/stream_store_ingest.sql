SELECT DISTINCT domain_id, occurrence_id, person_id, concept_id, event_date
FROM raw_events SEMI JOIN standard_concepts USING (domain_id, concept_id)
