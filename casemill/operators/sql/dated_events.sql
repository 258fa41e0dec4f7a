SELECT domain_id, person_id, concept_id, event_date, count(*) AS n_records
FROM usable_events
GROUP BY ALL
