SELECT
    phenotype_id, stratum_level, ancestry, sex_at_birth,
    count(*) FILTER (status = 1) AS n_cases, count(*) FILTER (status = 0) AS n_controls
FROM statuses
JOIN (
    SELECT
        person_id, unnest(['ancestry_sex', 'ancestry', 'sex', 'total']) AS stratum_level,
        unnest([ancestry, ancestry, 'ALL', 'ALL']) AS ancestry,
        unnest([sex_at_birth, 'ALL', sex_at_birth, 'ALL']) AS sex_at_birth
    FROM base_universe
) USING (person_id)
WHERE status IS NOT NULL
GROUP BY ALL
