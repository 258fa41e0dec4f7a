SELECT * FROM raw_events SEMI JOIN standard_concepts USING (domain_id, concept_id)
WHERE person_id IS NOT NULL AND event_date IS NOT NULL
