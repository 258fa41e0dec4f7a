SELECT
    date_trunc('week', received_at)::DATE AS week_start, domain_id, coalesce(site_code, 'unknown') AS site_code,
    count(*) AS n_rows,
    count(vocabulary_id) FILTER (person_id IS NOT NULL AND event_date IS NOT NULL) AS n_usable,
    count(*) FILTER (received_at::DATE - event_date > 30) AS n_late,
    max(received_at::DATE - event_date)::INTEGER AS max_lag_days
FROM raw_events LEFT JOIN standard_concepts USING (domain_id, concept_id)
GROUP BY ALL
