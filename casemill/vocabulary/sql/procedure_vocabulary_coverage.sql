WITH covered AS (
    SELECT phenotype_id, role, vocabulary_id, concept_id, person_id,
        count(DISTINCT vocabulary_id) OVER (PARTITION BY phenotype_id, role, person_id) AS n_routes
    FROM concept_sets
    JOIN standard_concepts USING (domain_id, concept_id)
    LEFT JOIN eligible_events USING (domain_id, concept_id)
    WHERE domain_id = 'Procedure'
)
SELECT
    phenotype_id, role, vocabulary_id, count(DISTINCT concept_id) AS n_concepts,
    count(DISTINCT person_id) AS n_people, count(DISTINCT person_id) FILTER (n_routes = 1) AS n_people_only
FROM (SELECT DISTINCT phenotype_id, role, domain_id FROM concept_sets WHERE domain_id = 'Procedure')
JOIN (SELECT DISTINCT domain_id, vocabulary_id FROM standard_concepts) USING (domain_id)
LEFT JOIN covered USING (phenotype_id, role, vocabulary_id)
GROUP BY ALL
