SELECT phenotype_id, person_id, ancestry, first_date, onset_age, count(DISTINCT event_date) AS n_dates
FROM final_cases
JOIN onset_ages USING (phenotype_id, person_id)
JOIN matching_events USING (phenotype_id, person_id)
JOIN base_universe USING (person_id)
WHERE role = 'case'
GROUP BY ALL
