SELECT phenotype_id, ancestry, count(*) FILTER (status = 1) AS n_cases, count(*) FILTER (status = 0) AS n_controls
FROM statuses JOIN base_universe USING (person_id)
WHERE status IS NOT NULL
GROUP BY ALL
