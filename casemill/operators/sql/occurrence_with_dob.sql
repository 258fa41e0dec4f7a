SELECT
    phenotype_id, role, domain_id, person_id, dob,
    min(event_date) AS min_date, max(event_date) AS max_date, count(*) AS n_dates
FROM matching_days LEFT JOIN cb_search_person USING (person_id)
GROUP BY ALL
