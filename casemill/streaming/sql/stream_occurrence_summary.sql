SELECT
    phenotype_id, person_id, min(event_date) AS min_date, max(event_date) AS max_date,
    count(DISTINCT event_date) AS n_dates, min(received_at)::DATE AS first_received
FROM usable_events JOIN concept_sets USING (domain_id, concept_id)
WHERE role = 'case'
GROUP BY ALL
