WITH hits AS (
    SELECT
        phenotype_id, person_id, list(DISTINCT role) AS roles, min(event_date) FILTER (role = 'case') AS onset,
        count(DISTINCT domain_id) FILTER (role = 'universe') AS n_met
    FROM usable_events JOIN concept_sets USING (domain_id, concept_id)
    WHERE received_at < TIMESTAMP '2023-01-01'
    GROUP BY ALL
)
SELECT
    phenotype_id,
    CASE
        WHEN coalesce(n_met, 0) < n_needed OR 'universe_excl' IN roles THEN 'missing'
        WHEN onset IS NULL THEN if('ctrl_excl' IN roles, 'missing', 'control')
        WHEN 'case_excl' IN roles OR isnan(case_max_age) THEN 'missing'
        WHEN (onset - dob) / 365.25::DOUBLE BETWEEN coalesce(case_min_age, 0) AND coalesce(case_max_age, 'inf')
            THEN 'case'
        ELSE 'missing'
    END AS old_label,
    CASE status WHEN 1 THEN 'case' WHEN 0 THEN 'control' ELSE 'missing' END AS new_label,
    count(*) AS n_people
FROM statuses
JOIN study_definitions USING (phenotype_id)
JOIN base_universe USING (person_id)
LEFT JOIN universe_needs USING (phenotype_id)
LEFT JOIN hits USING (phenotype_id, person_id)
GROUP BY ALL
