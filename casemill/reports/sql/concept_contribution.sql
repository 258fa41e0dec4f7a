SELECT
    phenotype_id, domain_id, concept_id,
    count(DISTINCT person_id) AS n_cases,
    count(DISTINCT person_id) FILTER (is_first) AS n_first,
    count(DISTINCT person_id) FILTER (n_concepts = 1) AS n_only,
    n_cases / any_value(n_all) AS case_share
FROM case_evidence
JOIN (SELECT phenotype_id, person_id, count(DISTINCT concept_id) AS n_concepts FROM case_evidence GROUP BY ALL)
    USING (phenotype_id, person_id)
JOIN (SELECT phenotype_id, count(*) AS n_all FROM final_cases GROUP BY ALL) USING (phenotype_id)
GROUP BY phenotype_id, domain_id, concept_id
