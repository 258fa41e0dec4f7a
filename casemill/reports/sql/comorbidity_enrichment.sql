SELECT
    phenotype_id, concept_id, domain_id,
    a AS n_cases_with, n_cases - a AS n_cases_without, c AS n_controls_with, n_controls - c AS n_controls_without,
    (a + 0.5)::DOUBLE * (n_controls_without + 0.5) / ((n_cases_without + 0.5)::DOUBLE * (c + 0.5)) AS odds_ratio
FROM (
    SELECT phenotype_id, concept_id, domain_id, count(*) FILTER (status = 1) AS a, count(*) FILTER (status = 0) AS c
    FROM (SELECT DISTINCT person_id, domain_id, concept_id FROM dated_events) JOIN statuses USING (person_id)
    GROUP BY ALL
)
JOIN phenotype_attrition USING (phenotype_id)
ANTI JOIN (FROM concept_sets WHERE role = 'case') USING (phenotype_id, domain_id, concept_id)
WHERE a >= 5
