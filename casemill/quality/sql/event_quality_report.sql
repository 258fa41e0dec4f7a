SELECT
    domain_id, coalesce(e.site_code, 'unknown') AS site_code, count(*) AS n_rows,
    count(DISTINCT occurrence_id) AS n_events,
    count(DISTINCT occurrence_id) FILTER (e.person_id IS NULL) AS n_no_person,
    count(DISTINCT occurrence_id) FILTER (e.person_id IS NOT NULL AND p.person_id IS NULL) AS n_unknown_person,
    count(DISTINCT occurrence_id) FILTER (event_date IS NULL) AS n_undated,
    count(DISTINCT occurrence_id) FILTER (event_date < dob) AS n_before_birth,
    count(DISTINCT occurrence_id) FILTER (event_date > received_at::DATE) AS n_future
FROM raw_events e LEFT JOIN cb_search_person p ON p.person_id = e.person_id
GROUP BY ALL
