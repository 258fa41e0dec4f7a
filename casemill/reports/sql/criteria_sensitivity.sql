WITH variants AS (
    SELECT phenotype_id, case_min_age, case_max_age, unnest([
        'as_defined', 'no_universe', 'no_universe_excl', 'no_case_excl', 'no_ctrl_excl',
        'no_case_proc', 'no_age_bounds', 'no_descendants'
    ]) AS variant
    FROM study_definitions
), firsts AS (
    SELECT phenotype_id, person_id, role, domain_id, is_seed, min(event_date) AS event_date
    FROM dated_events JOIN concept_sets USING (domain_id, concept_id)
    GROUP BY ALL
), hits AS (
    SELECT
        phenotype_id, variant, person_id, list(role) AS roles, min(event_date) FILTER (role = 'case') AS onset,
        count(DISTINCT domain_id) FILTER (role = 'universe') AS n_met
    FROM firsts JOIN variants USING (phenotype_id)
    WHERE variant <> 'no_' || role AND (is_seed OR variant <> 'no_descendants')
        AND (variant, role, domain_id) <> ('no_case_proc', 'case', 'Procedure')
    GROUP BY ALL
), relabelled AS (
    SELECT
        phenotype_id, variant, person_id, (onset - dob) / 365.25::DOUBLE AS age,
        coalesce(if(variant = 'no_age_bounds', NULL, case_min_age), 0) AS youngest,
        coalesce(if(variant = 'no_age_bounds', NULL, case_max_age), 'inf') AS oldest,
        CASE
            WHEN variant <> 'no_universe' AND coalesce(n_met, 0) < n_needed THEN NULL
            WHEN 'universe_excl' IN roles THEN NULL
            WHEN onset IS NOT NULL
                THEN if('case_excl' NOT IN roles AND age BETWEEN youngest AND oldest AND NOT isnan(oldest), 1, NULL)
            WHEN 'ctrl_excl' IN roles THEN NULL
            ELSE 0
        END AS status
    FROM eligible_pairs
    JOIN variants USING (phenotype_id)
    JOIN base_universe USING (person_id)
    LEFT JOIN universe_needs USING (phenotype_id)
    LEFT JOIN hits USING (phenotype_id, variant, person_id)
)
SELECT
    phenotype_id, variant, count(*) FILTER (status = 1) AS n_cases, count(*) FILTER (status = 0) AS n_controls,
    count(*) FILTER (status IS DISTINCT FROM defined) AS n_changed
FROM variants
LEFT JOIN relabelled USING (phenotype_id, variant)
LEFT JOIN (SELECT * RENAME (status AS defined) FROM statuses) USING (phenotype_id, person_id)
GROUP BY ALL
