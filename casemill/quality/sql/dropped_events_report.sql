SELECT
    e.domain_id,
    CASE
        WHEN standard_concept = 'S' AND c.domain_id = e.domain_id THEN 'kept'
        WHEN e.concept_id IS NULL OR e.concept_id = 0 THEN 'no_concept'
        WHEN c.concept_id IS NULL THEN 'unknown_concept'
        WHEN standard_concept IS DISTINCT FROM 'S' THEN 'not_standard'
        ELSE 'wrong_domain'
    END AS outcome,
    coalesce(c.vocabulary_id, 'unknown') AS vocabulary_id,
    count(*) AS n_rows, count(DISTINCT person_id) AS n_people, count(DISTINCT e.concept_id) AS n_concepts
FROM raw_events e LEFT JOIN concept c ON c.concept_id = e.concept_id
GROUP BY ALL
