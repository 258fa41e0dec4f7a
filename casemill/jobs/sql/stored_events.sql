SELECT domain_id, person_id, concept_id, event_date FROM usable_events
