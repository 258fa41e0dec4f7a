SELECT phenotype_id, person_id, ancestry, last_date, (last_date - dob) / 365.25::DOUBLE AS last_age
FROM final_controls
JOIN base_universe USING (person_id)
LEFT JOIN (SELECT person_id, max(event_date) AS last_date FROM dated_events GROUP BY ALL) USING (person_id)
