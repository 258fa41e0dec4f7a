SELECT phenotype_id, person_id, min(event_date) AS first_date, min(event_date - dob) / 365.25::DOUBLE AS onset_age
FROM matching_events JOIN base_universe USING (person_id)
WHERE role = 'case'
GROUP BY ALL
