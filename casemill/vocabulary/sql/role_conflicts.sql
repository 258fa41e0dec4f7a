SELECT
    phenotype_id, role, domain_id, n_case_concepts,
    count(DISTINCT concept_id) AS n_shared, count(DISTINCT person_id) AS n_people
FROM (
    SELECT phenotype_id, domain_id, concept_id, count(*) OVER (PARTITION BY phenotype_id, domain_id) AS n_case_concepts
    FROM concept_sets
    WHERE role = 'case'
)
JOIN concept_sets USING (phenotype_id, domain_id, concept_id)
LEFT JOIN eligible_events USING (domain_id, concept_id)
WHERE role IN ('universe_excl', 'case_excl')
GROUP BY ALL
