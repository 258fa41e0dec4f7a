WITH traits AS (
    SELECT
        person_id, unnest(['age_at_consent', 'is_female', 'n_event_days']) AS covariate,
        unnest([age_at_consent, (sex_at_birth = 'Female')::INTEGER, coalesce(n_days, 0)]) AS x
    FROM base_universe
    LEFT JOIN (SELECT person_id, count(DISTINCT event_date) AS n_days FROM dated_events GROUP BY ALL) USING (person_id)
)
SELECT
    phenotype_id, covariate,
    count(x) FILTER (status = 1) AS n_cases, count(x) FILTER (status = 0) AS n_controls,
    avg(x) FILTER (status = 1) AS mean_cases, avg(x) FILTER (status = 0) AS mean_controls,
    (mean_cases - mean_controls)
        / nullif(sqrt((var_samp(x) FILTER (status = 1) + var_samp(x) FILTER (status = 0)) / 2), 0) AS std_difference
FROM (SELECT phenotype_id, unnest(['age_at_consent', 'is_female', 'n_event_days']) AS covariate FROM study_definitions)
LEFT JOIN (FROM statuses JOIN traits USING (person_id)) USING (phenotype_id, covariate)
GROUP BY phenotype_id, covariate
