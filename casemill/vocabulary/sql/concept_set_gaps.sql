WITH gaps AS (
    SELECT phenotype_id, role, s.domain_id, g.concept_id, min(min_levels) AS min_levels
    FROM (FROM concept_seeds SEMI JOIN standard_concepts USING (domain_id, concept_id)) s
    JOIN hierarchy_closure ON ancestor_concept_id = s.concept_id
    JOIN standard_concepts g ON g.concept_id = descendant_concept_id AND g.domain_id = s.domain_id
    GROUP BY ALL
)
SELECT
    phenotype_id, role, domain_id, concept_id, min_levels,
    count(DISTINCT person_id) FILTER (n_dates IS NULL) AS n_missed_people
FROM gaps
ANTI JOIN concept_sets USING (phenotype_id, role, domain_id, concept_id)
LEFT JOIN eligible_events USING (domain_id, concept_id)
LEFT JOIN occurrence_summary USING (phenotype_id, role, domain_id, person_id)
GROUP BY ALL
